SELECT month_end, model_id, provider, launch_cost, arg_max(avg_cost_per_1m, effective_date) AS cost
FROM $month_ends AS months JOIN $price_moves AS moves ON effective_date <= month_end
GROUP BY ALL
