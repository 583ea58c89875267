"""Structured Streaming forms of the ingest jobs.

Each stream reads new input files, and every micro-batch merges into the
day-partitioned tables with the same idempotent steps as the batch jobs, so a
restart from the checkpoint (or a replayed batch) changes nothing.
"""
