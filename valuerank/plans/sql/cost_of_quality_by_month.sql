WITH grid AS (
    SELECT month_end, unnest(range(50, 90, 10)) AS min_score FROM $month_ends
), offers AS (
    SELECT * FROM $month_end_costs AS costs JOIN $avg_benchmark_score AS scores USING (model_id) WHERE cost > 0
)
SELECT grid.month_end, min_score, count(model_id) AS model_count,
       first(model_id ORDER BY round(cost, 9), model_id) AS model_id,
       first(cost ORDER BY round(cost, 9), model_id) AS avg_cost_per_1m
FROM grid LEFT JOIN offers ON offers.month_end = grid.month_end AND round(avg_benchmark_score, 9) >= min_score
GROUP BY grid.month_end, min_score
