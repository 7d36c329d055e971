SELECT station_id, ts,
       row_number() OVER (
           ORDER BY md5('42:' || station_id || ':' || strftime(ts, '%Y-%m-%dT%H:%M:%S.%f')),
                    station_id, ts)::INT AS sample_no,
       * EXCLUDE (station_id, ts, target_day1, target_day2, target_day3)
FROM ${training_frame}
QUALIFY sample_no <= 1000
