SELECT * FROM ${featured_series} WHERE COLUMNS(*) IS NOT NULL
