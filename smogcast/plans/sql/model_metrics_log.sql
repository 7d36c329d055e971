SELECT horizon, 'aqi_target_day' || horizon || '_model' AS model_name, model_version, model_id, kind,
       NULL::VARCHAR AS description, rmse, mae, r2
FROM saved_models LEFT JOIN ${holdout_metrics} USING (model_id, horizon, kind)
