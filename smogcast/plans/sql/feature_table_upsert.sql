SELECT station_id, ts,
       CASE WHEN merged.source IS NULL THEN 'untouched'
            WHEN earlier.ts IS NULL THEN 'inserted'
            WHEN later IS NOT DISTINCT FROM earlier THEN 'unchanged'
            ELSE 'updated' END AS outcome,
       later.* EXCLUDE (station_id, ts)
FROM ${upserted_observations} later
LEFT JOIN ${observations} earlier USING (station_id, ts)
LEFT JOIN ${merged_history} merged USING (station_id, ts)
