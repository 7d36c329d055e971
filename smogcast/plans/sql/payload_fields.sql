SELECT feed, field, count(*) AS n_having, max(n_objects) - count(*) AS n_lacking
FROM (SELECT feed, n_objects,
             unnest(list_distinct(list_concat(
                 json_keys(doc),
                 ['hourly.' || name FOR name IN json_keys(doc, '$.hourly')],
                 ['current.' || name FOR name IN json_keys(doc, '$.current')]))) AS field
      FROM (SELECT *, count(*) OVER (PARTITION BY feed) AS n_objects
            FROM (SELECT feed, doc FROM ${hourly_replies}
                  UNION ALL
                  SELECT feed, doc FROM ${snapshot_replies})
            WHERE doc IS NOT NULL))
GROUP BY ALL
