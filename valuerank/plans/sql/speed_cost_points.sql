SELECT model_id, provider, avg_cost_per_1m, tokens_per_second, 8 * avg_benchmark_score AS bubble_size
FROM $rated_models
