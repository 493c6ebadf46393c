SELECT *,
       row_number() OVER history AS price_version,
       lag(avg_cost_per_1m) OVER history AS previous_cost,
       lag(effective_date) OVER history AS previous_date,
       first(avg_cost_per_1m) OVER history AS launch_cost,
       first(effective_date) OVER history AS launch_date
FROM $price_timeline
WINDOW history AS (PARTITION BY model_id ORDER BY effective_date)
