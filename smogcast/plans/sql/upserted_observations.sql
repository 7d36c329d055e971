-- The stored rows after the merged logs have been upserted.
WITH upload AS (SELECT * EXCLUDE (source, row_no) FROM ${merged_history})
SELECT * FROM ${observations} ANTI JOIN upload USING (station_id, ts)
UNION ALL
SELECT * FROM upload
