WITH stored_features AS ${stream_feature_upsert}
SELECT * FROM ${forecast_3day}
