WITH mixes AS (
    SELECT *, unnest([10, 25, 50, 75, 90])::BIGINT AS input_pct FROM $rated_models
), valued AS (
    SELECT model_id, input_pct,
           (input_cost_per_1m * input_pct + output_cost_per_1m * (100 - input_pct)) / 100 AS blended_cost,
           avg_benchmark_score / nullif(blended_cost, 0) AS value_score
    FROM mixes
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY input_pct ORDER BY round(value_score, 9) DESC NULLS LAST) AS value_rank
    FROM valued
)
SELECT *, max(value_rank) FILTER (input_pct = 50) OVER (PARTITION BY model_id) - value_rank AS rank_change
FROM ranked
