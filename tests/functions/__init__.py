"""Tests for flowline.functions."""
