SELECT station_id, ts, aqi_roll_mean_6h, aqi_roll_mean_24h, aqi_roll_mean_48h, aqi_roll_mean_72h
FROM ${featured_series}
