-- Every saved model's prediction for every row that has all the features.
WITH RECURSIVE cells AS (
    SELECT station_id, ts, unnest(range(25)) AS feature_index, unnest([
        hour, day, month, day_of_week, temperature, humidity, pressure, wind_speed,
        aqi, pm25, pm10, o3, no2, so2, co, aqi_lag_1h, aqi_lag_3h, aqi_lag_24h,
        aqi_roll_mean_6h, aqi_roll_mean_24h, aqi_roll_mean_48h, aqi_roll_mean_72h,
        aqi_change_rate_1h, pressure_lag_24h, pressure_change_24h]) AS x
    FROM ${complete_cases}),
walk AS (
    SELECT station_id, ts, model_id, tree_no, node_no
    FROM cells JOIN tree_nodes n ON cells.feature_index = greatest(n.feature_index, 0)
    WHERE node_no = 0 AND model_id IN (SELECT model_id FROM saved_models)
    UNION ALL
    SELECT station_id, ts, model_id, tree_no, if(x <= threshold, left_no, right_no)
    FROM walk
    JOIN tree_nodes USING (model_id, tree_no, node_no)
    JOIN cells USING (station_id, ts, feature_index)),
terms AS (
    SELECT station_id, ts, model_id, leaf_value AS term
    FROM walk JOIN tree_nodes USING (model_id, tree_no, node_no)
    WHERE feature_index = -1
    UNION ALL
    SELECT station_id, ts, model_id, weight * x FROM cells JOIN model_weights USING (feature_index))
SELECT horizon, station_id, ts, model_id,
       intercept + if(kind = 'forest', avg(term), sum(term)) AS prediction
FROM terms JOIN saved_models USING (model_id)
GROUP BY horizon, station_id, ts, model_id, kind, intercept
