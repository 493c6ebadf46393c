SELECT model_id, provider, model_name, tokens_per_second, avg_cost_per_1m, avg_benchmark_score, value_score
FROM $rated_models
