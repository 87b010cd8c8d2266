"""Structured Streaming jobs over the order-line feed.

Sinks are written with ``foreachBatch`` into folders partitioned by the
micro-batch id, overwritten dynamically, so a replayed batch after a
failure rewrites exactly its own files: together with the checkpoint the
sinks are exactly-once.
"""
