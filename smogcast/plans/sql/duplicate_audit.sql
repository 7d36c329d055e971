SELECT station_id, ts,
       count(*) FILTER (source = 'history') AS n_history,
       count(*) FILTER (source = 'live') AS n_live,
       count(DISTINCT (hour, day, month, day_of_week, measures)) AS n_versions,
       first(source ORDER BY source, seq) AS first_source,
       first(seq ORDER BY source, seq) AS first_seq,
       last(source ORDER BY source, seq) AS last_source,
       last(seq ORDER BY source, seq) AS last_seq,
       bool_or(list_bool_or([measures[i] IS NOT NULL AND kept[i] IS NULL FOR i IN range(1, 12)]))
           AS loses_values
FROM (SELECT *,
             [temperature, humidity, pressure, wind_speed, aqi, pm25, pm10, o3, no2, so2, co]
                 AS measures,
             first_value(measures) OVER (PARTITION BY station_id, ts ORDER BY source DESC, seq DESC)
                 AS kept
      FROM ${union_sources} WHERE ts IS NOT NULL)
GROUP BY ALL
HAVING count(*) > 1
