"""Tests for the flowline library."""
