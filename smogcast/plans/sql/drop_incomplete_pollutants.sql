-- The observations that have all the required pollutants.
SELECT * FROM ${observations} WHERE pm10 + o3 + no2 + so2 + co IS NOT NULL
