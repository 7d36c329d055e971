SELECT station_id,
       count(*) FILTER (step = 'history') AS n_history,
       count(*) FILTER (step = 'live') AS n_live,
       count(*) FILTER (step IN ('history', 'live') AND is_flawed) AS n_unreadable,
       n_history + n_live - n_unreadable - count(*) FILTER (step = 'merged') AS n_duplicates,
       count(*) FILTER (step = 'merged') AS n_merged,
       count(*) FILTER (step = 'table') AS n_table,
       count(*) FILTER (step = 'table' AND is_flawed) AS n_incomplete,
       count(*) FILTER (step = 'frame') AS n_frame,
       n_frame * 4 // 5 AS n_train,
       n_frame - n_train AS n_test
FROM (SELECT station_id, source AS step, ts IS NULL AS is_flawed FROM ${union_sources}
      UNION ALL
      SELECT station_id, 'merged', false FROM ${merged_history}
      UNION ALL
      SELECT station_id, 'table', pm10 + o3 + no2 + so2 + co IS NULL FROM ${upserted_observations}
      UNION ALL
      SELECT station_id, 'frame', false FROM ${refreshed_frame})
GROUP BY station_id
