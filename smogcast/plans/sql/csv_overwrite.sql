SELECT * EXCLUDE (fetched_at, chunk_start, pos), fetched_at, chunk_start, pos
FROM ${backfill_history}
