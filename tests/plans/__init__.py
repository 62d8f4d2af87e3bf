"""Tests for flowline.plans."""
