WITH later AS ${refreshed_frame},
cells AS (
    UNPIVOT (SELECT 'old' AS side, * FROM ${training_frame} UNION ALL SELECT 'new', * FROM later)
    ON COLUMNS(* EXCLUDE (side, station_id, ts))),
changes AS (
    SELECT DISTINCT station_id, ts,
           CASE WHEN count(*) = 2 THEN 'changed'
                WHEN min(side) = 'new' THEN 'added'
                ELSE 'removed' END AS change_kind
    FROM cells
    GROUP BY station_id, ts, name
    HAVING count(*) = 1 OR max(value) - min(value) > 1e-6)
SELECT * FROM changes LEFT JOIN later USING (station_id, ts)
