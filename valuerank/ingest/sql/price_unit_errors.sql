WITH delivered AS (
    SELECT DISTINCT feed_id, model_id, day AS effective_date, (input_cost_per_1m + output_cost_per_1m) / 2 AS cost
    FROM $checked_prices
    WHERE is_valid
)
SELECT delivered.*, stored.effective_date AS stored_date, avg_cost_per_1m AS stored_cost,
       cost / nullif(avg_cost_per_1m, 0) AS factor
FROM delivered ASOF JOIN $price_timeline AS stored USING (model_id, effective_date)
WHERE round(factor, 9) >= 100
