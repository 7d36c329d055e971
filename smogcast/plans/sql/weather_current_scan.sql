SELECT station_id, fetched_at,
       (doc ->> '$.current.temperature_2m')::DOUBLE AS temperature,
       (doc ->> '$.current.relative_humidity_2m')::DOUBLE AS humidity,
       (doc ->> '$.current.surface_pressure')::DOUBLE AS pressure,
       (doc ->> '$.current.wind_speed_10m')::DOUBLE AS wind_speed
FROM ${snapshot_replies}
WHERE feed = 'weather_current' AND doc IS NOT NULL
