SELECT station_id, count(ts) AS n_rows, count(pm10 + o3 + no2 + so2 + co) AS n_clean,
       CASE WHEN n_rows = 0 THEN 'no_data'
            WHEN n_clean < 72 THEN 'short_history'
            ELSE 'missing_values' END AS reason
FROM stations FULL JOIN ${observations} USING (station_id)
WHERE station_id NOT IN (SELECT station_id FROM ${serving_frame})
GROUP BY station_id
