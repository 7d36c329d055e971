-- Distinct snapshots; doc is null unless the body is a JSON object.
SELECT DISTINCT station_id, fetched_at, feed,
       CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS doc
FROM snapshot_payloads
