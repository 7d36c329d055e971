SELECT station_id, lag(ts) OVER w AS before_ts, ts AS after_ts,
       date_diff('hour', before_ts, ts) - 1 AS missing_hours,
       row_no - lag(row_no) OVER w - 1 AS n_dropped
FROM ${feature_view_scan}
WHERE pm10 + o3 + no2 + so2 + co IS NOT NULL
WINDOW w AS (PARTITION BY station_id ORDER BY ts)
QUALIFY missing_hours > 0
