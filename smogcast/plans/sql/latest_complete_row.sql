SELECT * EXCLUDE (is_latest) FROM ${serving_frame} WHERE is_latest
