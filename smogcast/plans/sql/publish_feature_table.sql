WITH upload AS ${dedup_keep_first}
SELECT * FROM ${observations} ANTI JOIN upload USING (station_id, ts)
UNION ALL
SELECT * FROM upload
