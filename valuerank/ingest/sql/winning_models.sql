SELECT model_id, provider, model_name, version, day AS release_date, context_window_tokens, tokens_per_second
FROM $checked_models
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY feed_id DESC) = 1
