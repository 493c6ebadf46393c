SELECT model_id, effective_date, feed_id, cost AS avg_cost_per_1m,
       CASE WHEN round(cost, 9) <= 1.5 THEN 'budget'
            WHEN round(cost, 9) <= 5 THEN 'mid'
            ELSE 'premium' END AS price_tier
FROM $winning_prices
WHERE is_valid
QUALIFY effective_date = max(effective_date) OVER (PARTITION BY model_id)
