SELECT station_id, max(ts) AS last_ts, count(*)::INT AS n_readings,
       count(DISTINCT [aqi])::INT AS distinct_aqi, n_readings = 24 AND distinct_aqi = 1 AS is_frozen
FROM (SELECT * FROM ${log_readings}
      WHERE source = 'live'
      QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts DESC) <= 24)
GROUP BY station_id
