SELECT station_id, ts, aqi, aqi_lag_1h, aqi_lag_3h, aqi_lag_24h, aqi_change_rate_1h,
       pressure, pressure_lag_24h, pressure_change_24h
FROM ${featured_series}
