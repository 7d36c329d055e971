SELECT station_id, column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing
FROM ${merged_history}
UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (COLUMNS(* EXCLUDE (station_id, ts, source, row_no))))
GROUP BY ALL
