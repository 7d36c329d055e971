"""Structured Streaming versions of the ingest, upsert, forecast and monitoring jobs.

These jobs accept arbitrarily late data, so a watermark can't bound their state. State is kept in
partitioned Parquet tables instead of the state store, and micro-batch processing is idempotent.
"""
