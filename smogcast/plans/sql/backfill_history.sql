SELECT station_id, fetched_at, chunk_start, pos, ts,
       hour(ts)::INT AS hour, day(ts)::INT AS day, month(ts)::INT AS month,
       (isodow(ts) - 1)::INT AS day_of_week,
       temperature, humidity, pressure, wind_speed, aqi, pm25, pm10, o3, no2, so2, co
FROM ${weather_with_air}
JOIN ${chunk_quarantine} USING (station_id, fetched_at, chunk_start)
WHERE status IN ('ok', 'no_air')
