WITH costs AS (
    SELECT feed_id, CASE WHEN isfinite(input_cost_per_1m) AND isfinite(output_cost_per_1m)
                         THEN (input_cost_per_1m + output_cost_per_1m) / 2 END AS cost
    FROM price_feed
)
SELECT *, quantile_cont(cost, 0.9) OVER () AS cap, CASE WHEN cost > cap THEN cap ELSE cost END AS capped_cost
FROM costs
