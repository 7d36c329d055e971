SELECT * FROM ${backfill_history}
