"""Batch processing of sensor readings: decoding, archival, fault detection and fleet statistics."""
