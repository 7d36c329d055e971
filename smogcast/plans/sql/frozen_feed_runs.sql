SELECT station_id, min(ts) AS first_ts, max(ts) AS last_ts, aqi, count(*) AS n_rows
FROM (SELECT *, row_no - row_number() OVER (PARTITION BY station_id, aqi ORDER BY ts) AS run
      FROM ${feature_view_scan} WHERE aqi IS NOT NULL)
GROUP BY station_id, aqi, run
HAVING count(*) >= 24
