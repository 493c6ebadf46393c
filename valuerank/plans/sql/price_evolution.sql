WITH moves AS (
    SELECT *, 100 * (avg_cost_per_1m - previous_cost) / nullif(previous_cost, 0) AS change FROM $price_moves
)
SELECT provider, model_id, effective_date,
       round(CAST(avg_cost_per_1m AS DECIMAL(38, 9)), 4)::DOUBLE AS avg_cost_per_1m,
       round(CAST(change AS DECIMAL(38, 9)), 2)::DOUBLE AS pct_change_from_prev,
       price_version
FROM moves
