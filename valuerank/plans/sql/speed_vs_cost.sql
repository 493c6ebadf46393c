WITH rated AS (
    SELECT *, CAST(tokens_per_second / nullif(avg_cost_per_1m, 0) AS DECIMAL(38, 9)) AS speed_key
    FROM $rated_models
)
SELECT model_id, provider, model_name, tokens_per_second,
       round(cost_key, 4)::DOUBLE AS avg_cost_per_1m,
       round(score_key, 2)::DOUBLE AS avg_benchmark_score,
       round(speed_key, 4)::DOUBLE AS speed_per_dollar,
       rank() OVER (ORDER BY speed_key DESC NULLS LAST) AS efficiency_rank
FROM rated
