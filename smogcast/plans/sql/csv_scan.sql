SELECT seq, station_id,
       CASE WHEN regexp_full_match(trim(f[1], ' '),
                 '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?')
            THEN try_cast(trim(f[1], ' ') AS TIMESTAMP) END AS ts,
       try_cast(f[2] AS INT) AS hour,
       try_cast(f[3] AS INT) AS day,
       try_cast(f[4] AS INT) AS month,
       try_cast(f[5] AS INT) AS day_of_week,
       nullif(try_cast(f[6] AS DOUBLE), 'NaN'::DOUBLE) AS temperature,
       nullif(try_cast(f[7] AS DOUBLE), 'NaN'::DOUBLE) AS humidity,
       nullif(try_cast(f[8] AS DOUBLE), 'NaN'::DOUBLE) AS pressure,
       nullif(try_cast(f[9] AS DOUBLE), 'NaN'::DOUBLE) AS wind_speed,
       nullif(try_cast(f[10] AS DOUBLE), 'NaN'::DOUBLE) AS aqi,
       nullif(try_cast(f[11] AS DOUBLE), 'NaN'::DOUBLE) AS pm25,
       nullif(try_cast(f[12] AS DOUBLE), 'NaN'::DOUBLE) AS pm10,
       nullif(try_cast(f[13] AS DOUBLE), 'NaN'::DOUBLE) AS o3,
       nullif(try_cast(f[14] AS DOUBLE), 'NaN'::DOUBLE) AS no2,
       nullif(try_cast(f[15] AS DOUBLE), 'NaN'::DOUBLE) AS so2,
       nullif(try_cast(f[16] AS DOUBLE), 'NaN'::DOUBLE) AS co
FROM (SELECT seq, station_id,
             [trim(x, ' ') FOR x IN string_split(regexp_replace(line_text, '\r$', ''), ',')] AS f
      FROM training_csv_lines)
WHERE len(f) = 16 AND ts IS NOT NULL
  AND list_bool_and([regexp_full_match(x, '([+-]?\d+)?') FOR x IN f[2:5]])
  AND list_bool_and([regexp_full_match(x, '(?i)([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan)?')
                     FOR x IN f[6:16]])
