WITH tiered AS (
    SELECT *, CASE WHEN round(avg_cost_per_1m, 9) <= 1.5 THEN 'budget'
                   WHEN round(avg_cost_per_1m, 9) <= 5 THEN 'mid'
                   ELSE 'premium' END AS to_tier
    FROM $price_moves
), moves AS (
    SELECT *, lag(to_tier, 1, 'new') OVER (PARTITION BY model_id ORDER BY effective_date) AS from_tier FROM tiered
)
SELECT year(effective_date) AS effective_year, from_tier, to_tier,
       count(*) AS move_count,
       count(DISTINCT model_id) AS model_count,
       avg(effective_date - previous_date) AS avg_days_at_price
FROM moves
GROUP BY ALL
