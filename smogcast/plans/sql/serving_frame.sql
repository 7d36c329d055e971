WITH stored_features AS ${recent_history}
SELECT *, ts = max(ts) OVER (PARTITION BY station_id) AS is_latest FROM ${complete_cases}
