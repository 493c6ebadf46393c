SELECT provider, month_end, count(*) AS model_count, avg(cost) AS avg_cost_per_1m,
       100 * exp(avg(ln(nullif(cost, 0) / nullif(launch_cost, 0)))) AS price_index
FROM $month_end_costs
GROUP BY ALL
