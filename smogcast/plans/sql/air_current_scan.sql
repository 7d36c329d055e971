SELECT station_id, fetched_at,
       (doc ->> '$.current.us_aqi')::DOUBLE AS aqi,
       (doc ->> '$.current.pm2_5')::DOUBLE AS pm25,
       (doc ->> '$.current.pm10')::DOUBLE AS pm10,
       (doc ->> '$.current.ozone')::DOUBLE AS o3,
       (doc ->> '$.current.nitrogen_dioxide')::DOUBLE AS no2,
       (doc ->> '$.current.sulphur_dioxide')::DOUBLE AS so2,
       (doc ->> '$.current.carbon_monoxide')::DOUBLE AS co
FROM ${snapshot_replies}
WHERE feed = 'air_current' AND doc IS NOT NULL
