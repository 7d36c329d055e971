-- Within each log, the last row of every station and readable time.
SELECT * FROM ${union_sources}
WHERE ts IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY source, station_id, ts)
