-- The rows that have all the features.
SELECT * FROM (SELECT * EXCLUDE (target_day1, target_day2, target_day3) FROM ${featured_series})
WHERE COLUMNS(*) IS NOT NULL
