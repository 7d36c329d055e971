-- Each weather hour with the last air entry of its fetch that has the same time text.
SELECT w.*, a.pos AS air_pos, aqi, pm25, pm10, o3, no2, so2, co
FROM ${weather_hourly_scan} w
LEFT JOIN (SELECT * FROM ${air_hourly_scan}
           QUALIFY pos = max(pos) OVER (PARTITION BY station_id, fetched_at, chunk_start, time_text)
          ) a USING (station_id, fetched_at, chunk_start, time_text)
