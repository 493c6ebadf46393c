WITH moves AS (
    SELECT model_id, effective_date, cost,
           lag(effective_date) OVER history AS previous_date, lag(cost) OVER history AS previous_cost
    FROM $winning_prices
    WHERE is_valid
    WINDOW history AS (PARTITION BY model_id ORDER BY effective_date)
)
SELECT *, 100 * (cost - previous_cost) / previous_cost AS pct_change
FROM moves
WHERE previous_cost > 0 AND round(pct_change, 9) <= -20
