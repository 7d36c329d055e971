SELECT station_id, fetched_at, chunk_start, pos, time_text, ts,
       us_aqi[pos + 1] AS aqi,
       pm2_5[pos + 1] AS pm25,
       pm10[pos + 1] AS pm10,
       ozone[pos + 1] AS o3,
       nitrogen_dioxide[pos + 1] AS no2,
       sulphur_dioxide[pos + 1] AS so2,
       carbon_monoxide[pos + 1] AS co
FROM ${reply_times}
JOIN ${hourly_replies} USING (station_id, fetched_at, chunk_start, feed)
WHERE feed = 'air_hourly'
