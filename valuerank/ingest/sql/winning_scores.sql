-- The last sound delivery of each key; is_valid adds that its model is stored.
SELECT model_id, benchmark_name, day AS recorded_date, score, source_url, feed_id, is_valid
FROM $checked_scores
WHERE is_sound
QUALIFY row_number() OVER (PARTITION BY model_id, benchmark_name, day ORDER BY feed_id DESC) = 1
