SELECT station_id, ts, row_number() OVER (PARTITION BY station_id ORDER BY ts) - 1 AS row_no,
       * EXCLUDE (station_id, ts)
FROM ${observations}
