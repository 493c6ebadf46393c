SELECT model_id, input_cost_per_1m, output_cost_per_1m,
       (input_cost_per_1m + output_cost_per_1m) / 2 AS avg_cost_per_1m,
       effective_date,
       CASE WHEN round(avg_cost_per_1m, 9) <= 1.5 THEN 'budget'
            WHEN round(avg_cost_per_1m, 9) <= 5 THEN 'mid'
            ELSE 'premium' END AS price_tier
FROM pricing
QUALIFY effective_date = max(effective_date) OVER (PARTITION BY model_id)
