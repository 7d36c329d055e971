SELECT request_id, chunk_no, station_id, first_day + 31 * chunk_no AS chunk_start,
       least(chunk_start + 30, end_date) AS chunk_end
FROM (SELECT *, unnest(range((end_date - first_day) // 31 + 1))::INT AS chunk_no
      FROM (SELECT *, coalesce(start_date, end_date - 1280) AS first_day FROM backfill_requests)
      WHERE first_day <= end_date)
