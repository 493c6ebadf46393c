WITH paid AS (
    SELECT model_id, avg_cost_per_1m, rank() OVER (ORDER BY value_key DESC) AS base_rank,
           unnest(['MMLU', 'HumanEval', 'MATH', 'GPQA']) AS left_out
    FROM $rated_models
    WHERE value_score IS NOT NULL
), variants AS (
    SELECT left_out, model_id, base_rank,
           favg(score) FILTER (benchmark_name <> left_out) / any_value(avg_cost_per_1m) AS value_score
    FROM paid JOIN benchmarks USING (model_id)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN value_score IS NOT NULL
            THEN rank() OVER (PARTITION BY left_out ORDER BY round(value_score, 9) DESC NULLS LAST)
       END AS value_rank,
       base_rank - value_rank AS rank_change
FROM variants
