SELECT station_id, chunk_start, chunk_end, count(status) AS n_attempts,
       max(fetched_at) AS last_fetched_at, arg_max(status, fetched_at) AS last_status
FROM (SELECT DISTINCT station_id, chunk_start, chunk_end FROM ${backfill_chunks})
LEFT JOIN ${chunk_quarantine} USING (station_id, chunk_start, chunk_end)
GROUP BY ALL
HAVING count(*) FILTER (status = 'ok') = 0
