"""Incremental versions of the analyses over Structured Streaming, and table merges.

Every streaming query keeps its progress in a checkpoint location, so after a stop it
resumes from the last committed micro-batch; result tables are written idempotently per
batch, so a batch replayed after a failure neither double counts nor loses rows.
"""
