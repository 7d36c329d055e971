SELECT station_id, ts, source,
       row_number() OVER (PARTITION BY station_id ORDER BY ts) - 1 AS row_no,
       hour, day, month, day_of_week, temperature, humidity, pressure, wind_speed,
       aqi, pm25, pm10, o3, no2, so2, co
FROM (SELECT * FROM ${log_readings}
      QUALIFY source = 'live' OR count(*) OVER (PARTITION BY station_id, ts) = 1)
