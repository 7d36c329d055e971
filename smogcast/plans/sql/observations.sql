-- The distinct stored rows, with NaN turned to null.
-- NaN is found by its text: DuckDB may skip isnan, trusting Parquet statistics that ignore NaN.
SELECT DISTINCT station_id, ts, hour, day, month, day_of_week,
       if(temperature::VARCHAR LIKE '%nan', NULL, temperature) AS temperature,
       if(humidity::VARCHAR LIKE '%nan', NULL, humidity) AS humidity,
       if(pressure::VARCHAR LIKE '%nan', NULL, pressure) AS pressure,
       if(wind_speed::VARCHAR LIKE '%nan', NULL, wind_speed) AS wind_speed,
       if(aqi::VARCHAR LIKE '%nan', NULL, aqi) AS aqi,
       if(pm25::VARCHAR LIKE '%nan', NULL, pm25) AS pm25,
       if(pm10::VARCHAR LIKE '%nan', NULL, pm10) AS pm10,
       if(o3::VARCHAR LIKE '%nan', NULL, o3) AS o3,
       if(no2::VARCHAR LIKE '%nan', NULL, no2) AS no2,
       if(so2::VARCHAR LIKE '%nan', NULL, so2) AS so2,
       if(co::VARCHAR LIKE '%nan', NULL, co) AS co
FROM stored_features
