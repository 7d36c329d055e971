WITH readings AS (
    SELECT * FROM ${log_readings}
    UNPIVOT (value FOR measure IN (temperature, humidity, pressure, wind_speed,
                                   aqi, pm25, pm10, o3, no2, so2, co)))
SELECT l.station_id, l.measure, count(*) AS n_pairs,
       avg(l.value - h.value) AS bias, avg(abs(l.value - h.value)) AS mae
FROM readings l
JOIN readings h
  ON h.station_id = l.station_id AND h.measure = l.measure AND h.ts = date_trunc('hour', l.ts)
WHERE l.source = 'live' AND h.source = 'history'
GROUP BY ALL
