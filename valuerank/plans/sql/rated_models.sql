-- Models with scores and prices. The _key columns are their figures as comparisons see them.
SELECT *,
       avg_benchmark_score / nullif(avg_cost_per_1m, 0) AS value_score,
       CAST(avg_benchmark_score AS DECIMAL(38, 9)) AS score_key,
       CAST(avg_cost_per_1m AS DECIMAL(38, 9)) AS cost_key,
       CAST(value_score AS DECIMAL(38, 9)) AS value_key
FROM models
JOIN $latest_pricing AS prices USING (model_id)
JOIN $avg_benchmark_score AS scores USING (model_id)
