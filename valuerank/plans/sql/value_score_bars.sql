SELECT model_id, provider, value_score,
       row_number() OVER (ORDER BY value_key NULLS LAST, model_id) AS position,
       round(value_key, 1)::VARCHAR AS label
FROM $rated_models
