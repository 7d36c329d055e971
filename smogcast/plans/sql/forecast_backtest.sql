WITH saved_models AS ${current_models}
SELECT station_id, horizon, count(*) AS n_test, sqrt(avg(miss * miss)) AS rmse,
       avg(abs(miss)) AS mae, avg(miss) AS bias, sqrt(avg((aqi - actual) ** 2)) AS persistence_rmse
FROM ${held_out_predictions}
GROUP BY ALL
