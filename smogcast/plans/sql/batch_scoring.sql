WITH saved_models AS ${current_models}
SELECT * FROM ${predictions}
