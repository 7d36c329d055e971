-- The first good line of every station and time.
SELECT * EXCLUDE (seq) FROM ${csv_scan}
QUALIFY seq = min(seq) OVER (PARTITION BY station_id, ts)
