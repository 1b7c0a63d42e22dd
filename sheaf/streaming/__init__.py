"""Structured Streaming jobs: inputs read as streams, progress and state kept in checkpoint folders.

Every job writes through a sink that is exactly-once under restarts: the file sink's commit
log, or ``foreachBatch`` writes keyed by batch id and replayed idempotently.
"""
