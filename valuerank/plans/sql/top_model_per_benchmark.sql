SELECT benchmark_name, model_id, provider, model_name, score, 1::BIGINT AS benchmark_rank
FROM benchmarks JOIN models USING (model_id)
QUALIFY score = max(score) OVER (PARTITION BY benchmark_name)
