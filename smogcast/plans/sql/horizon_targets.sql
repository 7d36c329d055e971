SELECT station_id, ts, target_day1, target_day2, target_day3 FROM ${featured_series}
