SELECT station_id,
       json_object(
           'based_on_timestamp', strftime(based_on_timestamp, '%Y-%m-%dT%H:%M:%S.%f000'),
           'current_aqi', current_aqi,
           'current_category', current_category,
           'forecast', map_from_entries(list(
               ('day_' || horizon, struct_pack(predicted_aqi, category, is_hazardous))
               ORDER BY horizon)))::VARCHAR AS document
FROM ${forecast_3day}
GROUP BY station_id, based_on_timestamp, current_aqi, current_category
