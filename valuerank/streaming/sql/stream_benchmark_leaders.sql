SELECT benchmark_name, model_id, recorded_date, provider, score
FROM $stream_score_ingest AS scores JOIN models USING (model_id)
QUALIFY score = max(score) OVER (PARTITION BY benchmark_name)
