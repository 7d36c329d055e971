SELECT station_id, ts::DATE AS obs_date, count(*) AS n_received,
       count(*) FILTER (is_reading) AS n_readings,
       count(*) FILTER (is_reading AND pm10 + o3 + no2 + so2 + co IS NULL) AS n_incomplete,
       count(*) FILTER (is_reading AND aqi IS NULL) AS n_missing_aqi,
       max(ts) AS last_ts
FROM (SELECT *, seq = max(seq) OVER (PARTITION BY station_id, ts) AS is_reading
      FROM ${union_sources} WHERE source = 'live' AND ts IS NOT NULL)
GROUP BY ALL
