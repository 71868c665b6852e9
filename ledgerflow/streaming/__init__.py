"""Structured Streaming front end: landed transaction lines as a file stream.

Every query keeps its progress in a checkpoint below the shared folder and
runs with ``trigger(availableNow=True)`` (drain what has landed, then
stop), so it can be scheduled like a batch job or left running.  Sinks are
either Spark's exactly-once file sink or ``foreachBatch`` writers that are
idempotent when a micro-batch is replayed after a failure.
"""
