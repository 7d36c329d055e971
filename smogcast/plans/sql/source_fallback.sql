SELECT 'store_up' AS scenario, station_id, ts, 'store' AS source, * EXCLUDE (station_id, ts)
FROM ${observations}
UNION ALL
SELECT 'store_down', station_id, ts, 'csv', * EXCLUDE (station_id, ts)
FROM ${dedup_keep_first}
