-- Every clean observation with its features and targets, null where unknown.
SELECT *,
       lag(aqi, 1) OVER w AS aqi_lag_1h,
       lag(aqi, 3) OVER w AS aqi_lag_3h,
       lag(aqi, 24) OVER w AS aqi_lag_24h,
       if(count(aqi) OVER w6 = 6, avg(aqi) OVER w6, NULL) AS aqi_roll_mean_6h,
       if(count(aqi) OVER w24 = 24, avg(aqi) OVER w24, NULL) AS aqi_roll_mean_24h,
       if(count(aqi) OVER w48 = 48, avg(aqi) OVER w48, NULL) AS aqi_roll_mean_48h,
       if(count(aqi) OVER w72 = 72, avg(aqi) OVER w72, NULL) AS aqi_roll_mean_72h,
       aqi - aqi_lag_1h AS aqi_change_rate_1h,
       lag(pressure, 24) OVER w AS pressure_lag_24h,
       pressure - pressure_lag_24h AS pressure_change_24h,
       lead(aqi, 24) OVER w AS target_day1,
       lead(aqi, 48) OVER w AS target_day2,
       lead(aqi, 72) OVER w AS target_day3
FROM ${drop_incomplete_pollutants}
WINDOW w AS (PARTITION BY station_id ORDER BY ts),
       w6 AS (PARTITION BY station_id ORDER BY ts ROWS 5 PRECEDING),
       w24 AS (PARTITION BY station_id ORDER BY ts ROWS 23 PRECEDING),
       w48 AS (PARTITION BY station_id ORDER BY ts ROWS 47 PRECEDING),
       w72 AS (PARTITION BY station_id ORDER BY ts ROWS 71 PRECEDING)
