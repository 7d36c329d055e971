SELECT station_id, fetched_at, chunk_start, chunk_end,
       CASE WHEN n_replies < 2 THEN 'missing_payload'
            WHEN n_objects < 2 THEN 'bad_json'
            WHEN n_readable < n_times THEN 'bad_time'
            WHEN n_times IS NULL THEN 'empty'
            WHEN n_with_air = 0 THEN 'no_air'
            ELSE 'ok' END AS status,
       if(status IN ('ok', 'no_air'), n_times, 0) AS n_rows,
       if(status = 'ok', n_with_air, 0) AS n_matched
FROM (SELECT station_id, fetched_at, chunk_start, max(chunk_end) AS chunk_end,
             count(*) AS n_replies, count(doc) AS n_objects
      FROM ${hourly_replies} GROUP BY ALL)
LEFT JOIN (SELECT station_id, fetched_at, chunk_start,
                  count(*) AS n_times, count(ts) AS n_readable, count(air_pos) AS n_with_air
           FROM ${weather_with_air} GROUP BY ALL) USING (station_id, fetched_at, chunk_start)
