WITH forecasts AS ${forecast_3day}
SELECT station_id, 0 AS line_no, based_on_timestamp,
       'Current AQI: ' || current_aqi || ' (' || current_category || ')' AS line_text
FROM forecasts
UNION
SELECT station_id, horizon, based_on_timestamp,
       'Day ' || horizon || ': ' || predicted_aqi || ' (' || category || ')'
           || if(is_hazardous, ' ⚠️ HAZARDOUS ALERT', '')
FROM forecasts
