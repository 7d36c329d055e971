SELECT station_id, fetched_at, chunk_start, doc IS NOT NULL AS is_object,
       if(is_object, coalesce(array_to_string(json_keys(doc), ','), ''), NULL) AS top_keys,
       if(is_object, coalesce(len(times), 0), NULL)::INT AS n_hours,
       if(is_object, len(list_distinct(first_day)) + (list_count(first_day) < len(first_day))::INT,
          NULL)::INT AS distinct_aqi,
       distinct_aqi > 1 AS is_varying
FROM (SELECT *, coalesce(us_aqi[1:24], []) AS first_day FROM ${hourly_replies})
WHERE feed = 'air_hourly'
