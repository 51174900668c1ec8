"""Structured Streaming versions of the continuous jobs.

Every stream keeps its progress in a checkpoint folder and resumes after a stop.
Streams that must decide rows against everything committed before (ingest) run
their batch logic in ``foreachBatch`` and commit each micro-batch's outputs under
its batch id, so a retried batch replaces its own files and readers see only
committed batches.
"""
