WITH upload AS (SELECT * EXCLUDE (source, seq) FROM ${log_readings} WHERE source = 'live')
SELECT * FROM ${observations} ANTI JOIN upload USING (station_id, ts)
UNION ALL
SELECT * FROM upload
