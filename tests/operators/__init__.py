"""Tests for flowline.operators."""
