-- Every saved model's predictions for the test rows, beside the AQI that followed.
SELECT model_id, horizon, station_id, aqi, prediction,
       [target_day1, target_day2, target_day3][horizon] AS actual, prediction - actual AS miss
FROM ${predictions}
JOIN ${training_frame} USING (station_id, ts)
JOIN ${chronological_split} USING (station_id, ts)
WHERE split_name = 'test'
