WITH paid AS (
    SELECT model_id, avg_benchmark_score AS quality, value_score, tokens_per_second / avg_cost_per_1m AS speed
    FROM $rated_models
    WHERE cost_key > 0
), capped AS (
    SELECT model_id, quality,
           least(value_score, quantile_cont(value_score, 0.9) OVER ()) AS value,
           least(speed, quantile_cont(speed, 0.9) OVER ()) AS speed
    FROM paid
), scaled AS (
    SELECT model_id, part,
           coalesce((x - min(x) OVER same) / nullif(max(x) OVER same - min(x) OVER same, 0), 0.5) AS norm
    FROM capped UNPIVOT (x FOR part IN (quality, value, speed))
    WINDOW same AS (PARTITION BY part)
)
SELECT model_id,
       max(norm) FILTER (part = 'quality') AS quality_norm,
       max(norm) FILTER (part = 'value') AS value_norm,
       max(norm) FILTER (part = 'speed') AS speed_norm,
       avg(norm) AS composite,
       rank() OVER (ORDER BY round(avg(norm), 9) DESC) AS composite_rank
FROM scaled
GROUP BY model_id
