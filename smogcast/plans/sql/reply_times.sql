-- Every entry of every hourly reply's time list.
SELECT *,
       CASE WHEN regexp_full_match(trim(time_text, ' '),
                 '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?')
            THEN try_cast(trim(time_text, ' ') AS TIMESTAMP) END AS ts
FROM (SELECT station_id, fetched_at, chunk_start, feed,
             unnest(range(len(times)))::INT AS pos, unnest(times) AS time_text
      FROM ${hourly_replies})
