SELECT station_id, latitude, longitude, based_on_timestamp,
       min(horizon) AS first_horizon, count(*)::INT AS n_alert_days,
       first(horizon ORDER BY predicted_aqi DESC, horizon) AS peak_horizon,
       max(predicted_aqi) AS peak_aqi, arg_max(category, predicted_aqi) AS peak_category
FROM ${forecast_3day} LEFT JOIN stations USING (station_id)
WHERE predicted_aqi > 150
GROUP BY ALL
