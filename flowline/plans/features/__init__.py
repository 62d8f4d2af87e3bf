"""Per-device features: exponential moving average `avg_reading` and peak `max_reading`.

Both are initialised to 0.
"""
