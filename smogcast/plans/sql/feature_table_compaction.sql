WITH base AS (SELECT ts::DATE AS obs_date, count(*) AS n FROM ${observations} GROUP BY ALL),
appended AS (SELECT ts::DATE AS obs_date, count(*) AS n FROM ${union_sources} GROUP BY ALL),
kept AS (
    SELECT ts::DATE AS obs_date, count(*) AS n_kept, coalesce(sum(aqi), 0) AS aqi_sum,
           sum(11 - list_count([
               temperature, humidity, pressure, wind_speed, aqi, pm25, pm10, o3, no2, so2, co
           ]))::BIGINT AS n_missing
    FROM ${upserted_observations} GROUP BY ALL)
SELECT obs_date, coalesce(base.n, 0) AS n_base, coalesce(appended.n, 0) AS n_appended, n_kept,
       n_base + n_appended - n_kept AS n_removed, n_missing, aqi_sum
FROM kept LEFT JOIN base USING (obs_date) LEFT JOIN appended USING (obs_date)
