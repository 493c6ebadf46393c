WITH points AS (
    SELECT provider, model_id, (effective_date - launch_date) / 365.25 AS x, ln(avg_cost_per_1m / launch_cost) AS y
    FROM $price_moves
    WHERE price_version > 1 AND avg_cost_per_1m > 0 AND launch_cost > 0
)
SELECT provider, count(*) AS point_count, count(DISTINCT model_id) AS model_count,
       sum(x * y) / sum(x * x) AS yearly_log_change
FROM points
GROUP BY provider
