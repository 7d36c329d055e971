SELECT station_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows,
       count(DISTINCT date_trunc('hour', ts)) AS n_hours,
       date_diff('hour', first_ts, last_ts) + 1 - n_hours AS missing_hours
FROM ${merged_history}
GROUP BY station_id
