SELECT f.station_id, horizon, due_ts, predicted_aqi, m.ts AS observed_ts, m.aqi AS observed_aqi,
       predicted_aqi - m.aqi AS forecast_error
FROM (SELECT *, based_on_timestamp + to_hours(24 * horizon) AS due_ts FROM ${forecast_3day}) f
LEFT JOIN (SELECT * FROM ${merged_history} WHERE aqi IS NOT NULL) m
       ON m.station_id = f.station_id
      AND m.ts BETWEEN due_ts - INTERVAL 60 MINUTE AND due_ts + INTERVAL 60 MINUTE
QUALIFY 1 = row_number() OVER (
    PARTITION BY f.station_id, horizon ORDER BY abs(epoch_us(m.ts) - epoch_us(due_ts)), m.ts)
