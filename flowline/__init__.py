"""Batch and streaming data pipelines for shop orders and sensor fleets, built on PySpark."""

__version__ = "0.1.0"
