-- Distinct hourly payloads; doc is null unless the body is a JSON object.
SELECT station_id, fetched_at, chunk_start, chunk_end, feed,
       CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS doc,
       (doc -> '$.hourly.time')::VARCHAR[] AS times,
       (doc -> '$.hourly.temperature_2m')::DOUBLE[] AS temperature_2m,
       (doc -> '$.hourly.relative_humidity_2m')::DOUBLE[] AS relative_humidity_2m,
       (doc -> '$.hourly.surface_pressure')::DOUBLE[] AS surface_pressure,
       (doc -> '$.hourly.wind_speed_10m')::DOUBLE[] AS wind_speed_10m,
       (doc -> '$.hourly.us_aqi')::DOUBLE[] AS us_aqi,
       (doc -> '$.hourly.pm2_5')::DOUBLE[] AS pm2_5,
       (doc -> '$.hourly.pm10')::DOUBLE[] AS pm10,
       (doc -> '$.hourly.ozone')::DOUBLE[] AS ozone,
       (doc -> '$.hourly.nitrogen_dioxide')::DOUBLE[] AS nitrogen_dioxide,
       (doc -> '$.hourly.sulphur_dioxide')::DOUBLE[] AS sulphur_dioxide,
       (doc -> '$.hourly.carbon_monoxide')::DOUBLE[] AS carbon_monoxide
FROM (SELECT DISTINCT * FROM hourly_payloads)
