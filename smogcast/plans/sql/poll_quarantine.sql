SELECT station_id, fetched_at,
       CASE WHEN station_id NOT IN (SELECT station_id FROM stations) THEN 'unknown_station'
            WHEN n_replies < 2 THEN 'missing_payload'
            WHEN n_objects < 2 THEN 'bad_json'
            WHEN n_missing > 0 THEN 'incomplete'
            ELSE 'ok' END AS status,
       n_missing
FROM (SELECT station_id, fetched_at, count(*) AS n_replies, count(doc) AS n_objects
      FROM ${snapshot_replies} GROUP BY ALL)
LEFT JOIN (SELECT station_id, fetched_at,
                  (11 - list_count([temperature, humidity, pressure, wind_speed,
                                    aqi, pm25, pm10, o3, no2, so2, co]))::INT AS n_missing
           FROM ${live_poll_append}) USING (station_id, fetched_at)
