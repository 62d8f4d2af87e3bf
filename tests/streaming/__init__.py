"""Tests of flowline.streaming."""
