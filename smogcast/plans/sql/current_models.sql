-- Each horizon's model with the highest version.
SELECT * FROM saved_models QUALIFY model_version = max(model_version) OVER (PARTITION BY horizon)
