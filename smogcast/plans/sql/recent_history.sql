SELECT * FROM ${drop_incomplete_pollutants}
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts DESC) <= 82
