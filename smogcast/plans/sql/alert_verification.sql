WITH saved_models AS ${current_models}
SELECT horizon,
       CASE WHEN rounded IS NULL THEN 'Unknown'
            WHEN rounded <= 50 THEN 'Good'
            WHEN rounded <= 100 THEN 'Moderate'
            WHEN rounded <= 150 THEN 'Unhealthy for Sensitive Groups'
            WHEN rounded <= 200 THEN 'Unhealthy'
            WHEN rounded <= 300 THEN 'Very Unhealthy'
            ELSE 'Hazardous' END AS predicted_category,
       CASE WHEN actual IS NULL THEN 'Unknown'
            WHEN actual <= 50 THEN 'Good'
            WHEN actual <= 100 THEN 'Moderate'
            WHEN actual <= 150 THEN 'Unhealthy for Sensitive Groups'
            WHEN actual <= 200 THEN 'Unhealthy'
            WHEN actual <= 300 THEN 'Very Unhealthy'
            ELSE 'Hazardous' END AS actual_category,
       if(rounded > 150, if(actual > 150, 'hit', 'false_alarm'), if(actual > 150, 'miss', 'quiet'))
           AS outcome,
       count(*) AS n_rows
FROM (SELECT *, printf('%.1f', prediction)::DOUBLE AS rounded FROM ${held_out_predictions})
GROUP BY ALL
