SELECT station_id, fetched_at, chunk_start, pos, time_text, ts,
       temperature_2m[pos + 1] AS temperature,
       relative_humidity_2m[pos + 1] AS humidity,
       surface_pressure[pos + 1] AS pressure,
       wind_speed_10m[pos + 1] AS wind_speed
FROM ${reply_times}
JOIN ${hourly_replies} USING (station_id, fetched_at, chunk_start, feed)
WHERE feed = 'weather_hourly'
