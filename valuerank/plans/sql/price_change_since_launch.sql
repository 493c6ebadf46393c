SELECT model_id, provider, launch_cost,
       arg_max(avg_cost_per_1m, effective_date) AS current_cost,
       max(effective_date) - min(effective_date) AS days_between,
       100 * (current_cost - launch_cost) / nullif(launch_cost, 0) AS total_pct_change,
       count(*) FILTER (round(avg_cost_per_1m, 9) < round(previous_cost, 9)) AS cut_count,
       count(*) FILTER (round(avg_cost_per_1m, 9) > round(previous_cost, 9)) AS rise_count
FROM $price_moves
GROUP BY model_id, provider, launch_cost
