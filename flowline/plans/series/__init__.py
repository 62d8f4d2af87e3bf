"""Time-series processing. Each field has one value per measurement, device tag and timestamp."""
