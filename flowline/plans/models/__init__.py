"""Models trained on device features and readings."""
