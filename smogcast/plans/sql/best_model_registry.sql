SELECT horizon, 'aqi_target_day' || horizon || '_model' AS model_name,
       max(model_version) OVER (PARTITION BY horizon) + 1 AS new_version, model_id, kind,
       'Best model (' || kind || ') for target_day' || horizon || ' AQI forecast' AS description,
       rmse, mae, r2
FROM ${holdout_metrics} JOIN saved_models USING (model_id, horizon, kind)
QUALIFY 1 = row_number() OVER (
    PARTITION BY horizon
    ORDER BY rmse, list_position(['ridge', 'forest', 'boosting'], kind), model_version DESC)
