-- The last sound delivery of each key; is_valid adds that its model is stored.
SELECT model_id, day AS effective_date, input_cost_per_1m, output_cost_per_1m, currency, source_url, feed_id,
       (input_cost_per_1m + output_cost_per_1m) / 2 AS cost, is_valid
FROM $checked_prices
WHERE is_sound
QUALIFY row_number() OVER (PARTITION BY model_id, day ORDER BY feed_id DESC) = 1
