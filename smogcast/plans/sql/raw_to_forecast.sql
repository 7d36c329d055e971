WITH candidates AS (
    SELECT 0 AS strength, * FROM ${observations}
    UNION ALL BY NAME
    SELECT if(source = 'history', 1, 3) AS strength, * FROM ${union_sources} WHERE ts IS NOT NULL
    UNION ALL BY NAME
    SELECT 2 AS strength, * FROM ${backfill_history}
    UNION ALL BY NAME
    SELECT 4 AS strength, * FROM ${live_poll_append}),
published AS (
    SELECT * FROM candidates
    QUALIFY 1 = row_number() OVER (
        PARTITION BY station_id, ts
        ORDER BY strength DESC, seq DESC, fetched_at DESC, chunk_start DESC, pos DESC))
SELECT *
FROM (WITH stored_features AS (FROM published) FROM ${forecast_3day})
JOIN (SELECT station_id, count(*) AS n_rows FROM published GROUP BY ALL) USING (station_id)
