SELECT station_id, ts,
       [hour, day, month, day_of_week, temperature, humidity, pressure, wind_speed,
        aqi, pm25, pm10, o3, no2, so2, co, aqi_lag_1h, aqi_lag_3h, aqi_lag_24h,
        aqi_roll_mean_6h, aqi_roll_mean_24h, aqi_roll_mean_48h, aqi_roll_mean_72h,
        aqi_change_rate_1h, pressure_lag_24h, pressure_change_24h] AS features,
       target_day1, target_day2, target_day3
FROM ${training_frame}
