SELECT station_id, ts, row_number() OVER (PARTITION BY station_id ORDER BY ts) - 1 AS row_no,
       if(row_no < count(*) OVER (PARTITION BY station_id) * 4 // 5, 'train', 'test') AS split_name
FROM ${training_frame}
