SELECT provider, model_id, effective_date, (input_cost_per_1m + output_cost_per_1m) / 2 AS avg_cost_per_1m
FROM pricing JOIN models USING (model_id)
ORDER BY effective_date, model_id
