WITH listed AS (
    SELECT unnest(range(1, 7)) AS position,
           unnest(['value_score_ranking', 'best_per_tier', 'category_rankings', 'price_evolution',
                   'speed_vs_cost', 'top_model_per_benchmark']) AS report
), written AS (
    SELECT 1 AS position, model_id FROM $value_score_ranking
    UNION ALL SELECT 2, model_id FROM $best_per_tier
    UNION ALL SELECT 3, model_id FROM $category_rankings
    UNION ALL SELECT 4, model_id FROM $price_evolution
    UNION ALL SELECT 5, model_id FROM $speed_vs_cost
    UNION ALL SELECT 6, model_id FROM $top_model_per_benchmark
)
SELECT position, report, count(model_id) AS row_count, count(DISTINCT model_id) AS model_count
FROM listed LEFT JOIN written USING (position)
GROUP BY ALL
