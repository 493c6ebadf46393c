SELECT model_id, count(*) AS score_count, avg(score) AS avg_benchmark_score,
       any_value(input_cost_per_1m + output_cost_per_1m) / 2 AS avg_cost_per_1m,
       avg_benchmark_score / nullif(avg_cost_per_1m, 0) AS value_score
FROM $merged_scores AS scores JOIN $upsert_prices AS prices USING (model_id)
WHERE is_current
GROUP BY model_id
