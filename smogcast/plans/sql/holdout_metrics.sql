SELECT model_id, horizon, kind, count(*) AS n_test,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       if(min(actual) = max(actual), (rmse < 1e-9)::DOUBLE,
          1 - avg(miss * miss) / var_pop(actual)) AS r2
FROM ${held_out_predictions} JOIN saved_models USING (model_id, horizon)
GROUP BY model_id, horizon, kind
