WITH stored_features AS ${recent_history}
SELECT station_id, horizon, ts AS based_on_timestamp, aqi AS current_aqi,
       CASE WHEN aqi IS NULL THEN 'Unknown'
            WHEN aqi <= 50 THEN 'Good'
            WHEN aqi <= 100 THEN 'Moderate'
            WHEN aqi <= 150 THEN 'Unhealthy for Sensitive Groups'
            WHEN aqi <= 200 THEN 'Unhealthy'
            WHEN aqi <= 300 THEN 'Very Unhealthy'
            ELSE 'Hazardous' END AS current_category,
       printf('%.1f', prediction)::DOUBLE AS predicted_aqi,
       CASE WHEN predicted_aqi IS NULL THEN 'Unknown'
            WHEN predicted_aqi <= 50 THEN 'Good'
            WHEN predicted_aqi <= 100 THEN 'Moderate'
            WHEN predicted_aqi <= 150 THEN 'Unhealthy for Sensitive Groups'
            WHEN predicted_aqi <= 200 THEN 'Unhealthy'
            WHEN predicted_aqi <= 300 THEN 'Very Unhealthy'
            ELSE 'Hazardous' END AS category,
       predicted_aqi > 150 AS is_hazardous
FROM ${serving_frame} JOIN ${batch_scoring} USING (station_id, ts)
WHERE is_latest
