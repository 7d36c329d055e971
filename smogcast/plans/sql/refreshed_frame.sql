-- The training frame of the table that the upsert leaves.
WITH stored_features AS ${upserted_observations}
SELECT * FROM ${training_frame}
