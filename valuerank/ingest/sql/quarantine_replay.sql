-- Of the rules that a held row breaks, the first of date, required, range, domain and reference is named.
WITH refused AS (
    SELECT DISTINCT 'score_feed' AS table_name, feed_id, model_id, benchmark_name AS detail, day, score AS value,
           CASE WHEN recorded_date <> '' AND day IS NULL THEN 'date'
                WHEN (model_id <> '' AND benchmark_name <> '' AND source_url <> '' AND recorded_date <> ''
                      AND score IS NOT NULL) IS NOT TRUE THEN 'required'
                WHEN score NOT BETWEEN 0 AND 100 THEN 'range'
                WHEN NOT is_sound THEN 'domain' END AS own_fault
    FROM $checked_scores WHERE NOT is_valid
    UNION ALL
    SELECT DISTINCT 'price_feed', feed_id, model_id, '', day, (input_cost_per_1m + output_cost_per_1m) / 2 AS value,
           CASE WHEN effective_date <> '' AND day IS NULL THEN 'date'
                WHEN (model_id <> '' AND currency <> '' AND source_url <> '' AND effective_date <> ''
                      AND value IS NOT NULL) IS NOT TRUE THEN 'required'
                WHEN NOT is_sound THEN 'range' END
    FROM $checked_prices WHERE NOT is_valid
), replayed AS (
    SELECT *, coalesce(own_fault, CASE WHEN model_id NOT IN (SELECT model_id FROM $winning_models)
                                       THEN 'reference' END) AS reason
    FROM refused
)
SELECT table_name, feed_id, model_id,
       CASE WHEN reason IS NOT NULL THEN 'held'
            WHEN feed_id = max(feed_id) OVER same_key THEN 'merged' ELSE 'superseded' END AS outcome,
       reason,
       CASE WHEN reason IS NULL THEN arg_max(value, feed_id) OVER same_key END AS stored_value
FROM replayed
WINDOW same_key AS (PARTITION BY table_name, model_id, detail, day, reason)
