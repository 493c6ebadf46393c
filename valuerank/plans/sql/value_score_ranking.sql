SELECT model_id, provider, model_name,
       round(score_key, 2)::DOUBLE AS avg_benchmark_score,
       round(cost_key, 4)::DOUBLE AS avg_cost_per_1m,
       round(value_key, 4)::DOUBLE AS value_score,
       rank() OVER (ORDER BY value_key DESC NULLS LAST) AS value_rank
FROM $rated_models
