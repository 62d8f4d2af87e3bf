"""Structured Streaming jobs.

Device clocks can be days behind or centuries ahead, so no job sets an event-time watermark: one
fast clock would make Spark drop all correctly timestamped readings as late. The resulting unbounded
state is kept in tables on shared storage instead of on the executors.

Every job produces the same result regardless of batch boundaries, batch arrival order or
restarts.
"""
