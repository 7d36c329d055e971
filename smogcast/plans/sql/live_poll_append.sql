SELECT station_id, fetched_at, timezone(stations.timezone, fetched_at) AS ts,
       hour(ts)::INT AS hour, day(ts)::INT AS day, month(ts)::INT AS month,
       (isodow(ts) - 1)::INT AS day_of_week,
       temperature, humidity, pressure, wind_speed, aqi, pm25, pm10, o3, no2, so2, co
FROM ${weather_current_scan}
JOIN ${air_current_scan} USING (station_id, fetched_at)
JOIN stations USING (station_id)
