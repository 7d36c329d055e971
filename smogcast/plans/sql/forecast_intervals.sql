WITH residuals AS (
    SELECT horizon, -miss AS residual, printf('%.1f', prediction)::DOUBLE AS rounded,
           CASE WHEN rounded <= 50 THEN 'Good'
                WHEN rounded <= 100 THEN 'Moderate'
                WHEN rounded <= 150 THEN 'Unhealthy for Sensitive Groups'
                WHEN rounded <= 200 THEN 'Unhealthy'
                WHEN rounded <= 300 THEN 'Very Unhealthy'
                ELSE 'Hazardous' END AS category
    FROM ${held_out_predictions} SEMI JOIN ${current_models} USING (model_id)),
unrounded AS (SELECT * RENAME (ts AS based_on_timestamp) FROM ${batch_scoring})
SELECT station_id, horizon, predicted_aqi, category, count(residual) AS n_residuals,
       list_sort(list(prediction + residual))[(count(residual) + 9) // 10] AS low_aqi,
       list_sort(list(prediction + residual))[(9 * count(residual) + 9) // 10] AS high_aqi,
       avg((prediction + residual > 150 + 1e-9)::INT) AS alert_probability
FROM ${forecast_3day}
JOIN unrounded USING (station_id, horizon, based_on_timestamp)
LEFT JOIN residuals USING (horizon, category)
GROUP BY station_id, horizon, predicted_aqi, category
