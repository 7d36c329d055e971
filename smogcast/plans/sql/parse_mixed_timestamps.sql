SELECT source, seq, ts, strftime(ts, '%Y-%m-%dT%H:%M:%S.%f') AS iso_text,
       strftime(ts, '%Y-%m-%d') AS date_text
FROM ${union_sources}
