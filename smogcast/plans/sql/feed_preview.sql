SELECT station_id, fetched_at, chunk_start, pos, time_text, aqi, pm25
FROM ${air_hourly_scan}
WHERE pos < 10
