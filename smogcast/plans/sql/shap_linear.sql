SELECT horizon, station_id, ts, feature, feature_value, weight * (feature_value - mean) AS phi,
       intercept + sum(weight * mean) OVER (PARTITION BY horizon, station_id, ts) AS base_value
FROM (SELECT *, avg(feature_value) OVER (PARTITION BY feature) AS mean,
             list_position([
                 'hour', 'day', 'month', 'day_of_week', 'temperature', 'humidity', 'pressure',
                 'wind_speed', 'aqi', 'pm25', 'pm10', 'o3', 'no2', 'so2', 'co',
                 'aqi_lag_1h', 'aqi_lag_3h', 'aqi_lag_24h',
                 'aqi_roll_mean_6h', 'aqi_roll_mean_24h', 'aqi_roll_mean_48h', 'aqi_roll_mean_72h',
                 'aqi_change_rate_1h', 'pressure_lag_24h', 'pressure_change_24h'
             ], feature) - 1 AS feature_index
      FROM (UNPIVOT ${training_frame}
            ON COLUMNS(* EXCLUDE (station_id, ts, target_day1, target_day2, target_day3))
            INTO NAME feature VALUE feature_value))
JOIN model_weights USING (feature_index)
JOIN ${current_models} USING (model_id)
