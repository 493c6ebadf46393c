WITH monthly AS (
    SELECT month_end, model_id, provider, favg(score) / any_value(cost) AS value_score
    FROM $month_end_costs AS costs JOIN benchmarks USING (model_id)
    WHERE cost > 0 AND recorded_date <= month_end
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY month_end ORDER BY round(value_score, 9) DESC) AS value_rank
FROM monthly
QUALIFY value_rank <= 10
