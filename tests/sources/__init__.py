"""Tests of flowline.sources."""
