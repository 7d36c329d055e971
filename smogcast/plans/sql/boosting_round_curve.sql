WITH RECURSIVE frame AS (
    SELECT * FROM ${training_frame} JOIN ${chronological_split} USING (station_id, ts)),
cells AS (
    SELECT station_id, ts, unnest(range(25)) AS feature_index, unnest([
        hour, day, month, day_of_week, temperature, humidity, pressure, wind_speed,
        aqi, pm25, pm10, o3, no2, so2, co, aqi_lag_1h, aqi_lag_3h, aqi_lag_24h,
        aqi_roll_mean_6h, aqi_roll_mean_24h, aqi_roll_mean_48h, aqi_roll_mean_72h,
        aqi_change_rate_1h, pressure_lag_24h, pressure_change_24h]) AS x
    FROM frame),
nodes AS (SELECT * FROM tree_nodes JOIN saved_models USING (model_id) WHERE kind = 'boosting'),
walk AS (
    SELECT station_id, ts, model_id, tree_no, node_no
    FROM cells JOIN nodes ON cells.feature_index = greatest(nodes.feature_index, 0)
    WHERE node_no = 0
    UNION ALL
    SELECT station_id, ts, model_id, tree_no, if(x <= threshold, left_no, right_no)
    FROM walk
    JOIN nodes USING (model_id, tree_no, node_no)
    JOIN cells USING (station_id, ts, feature_index)),
staged AS (
    SELECT model_id, horizon, split_name, row_number() OVER rounds AS n_trees,
           intercept + sum(leaf_value) OVER rounds
               - [target_day1, target_day2, target_day3][horizon] AS miss
    FROM walk JOIN nodes USING (model_id, tree_no, node_no) JOIN frame USING (station_id, ts)
    WHERE feature_index = -1
    WINDOW rounds AS (PARTITION BY model_id, station_id, ts ORDER BY tree_no))
SELECT model_id, n_trees::INT AS n_trees, horizon,
       sqrt(avg(miss * miss) FILTER (split_name = 'train')) AS train_rmse,
       sqrt(avg(miss * miss) FILTER (split_name = 'test')) AS test_rmse
FROM staged
GROUP BY ALL
