WITH listings AS (
    SELECT *, (input_cost_per_1m, output_cost_per_1m, currency) AS price FROM pricing
), changes AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY model_id ORDER BY effective_date) AS is_change
    FROM listings
), runs AS (
    SELECT *, sum(is_change::INT) OVER (PARTITION BY model_id ORDER BY effective_date) AS run FROM changes
)
SELECT model_id, min(effective_date) AS valid_from,
       lead(min(effective_date)) OVER (PARTITION BY model_id ORDER BY run) AS valid_to,
       input_cost_per_1m, output_cost_per_1m, currency, count(*) AS listing_count
FROM runs
GROUP BY model_id, run, input_cost_per_1m, output_cost_per_1m, currency
