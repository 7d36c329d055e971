SELECT station_id, date_trunc('month', ts)::DATE AS month_start,
       CASE WHEN aqi IS NULL THEN 'Unknown'
            WHEN aqi <= 50 THEN 'Good'
            WHEN aqi <= 100 THEN 'Moderate'
            WHEN aqi <= 150 THEN 'Unhealthy for Sensitive Groups'
            WHEN aqi <= 200 THEN 'Unhealthy'
            WHEN aqi <= 300 THEN 'Very Unhealthy'
            ELSE 'Hazardous' END AS category,
       count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY station_id, month_start) AS share
FROM ${observations}
GROUP BY 1, 2, 3
