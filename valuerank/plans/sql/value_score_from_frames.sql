WITH scores AS (
    SELECT model_id, avg(score) AS avg_benchmark_score FROM $checked_scores GROUP BY model_id
), costs AS (
    SELECT model_id, (input_cost_per_1m + output_cost_per_1m) / 2 AS avg_cost_per_1m
    FROM $checked_prices
    WHERE day IS NOT NULL AND avg_cost_per_1m IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY day DESC, feed_id DESC) = 1
)
SELECT * EXCLUDE (day, is_valid), avg_benchmark_score / nullif(avg_cost_per_1m, 0) AS value_score
FROM $checked_models AS delivered JOIN costs USING (model_id) JOIN scores USING (model_id)
WHERE model_id <> '' AND avg_benchmark_score IS NOT NULL
