WITH stored AS (
    SELECT model_id, effective_date, input_cost_per_1m, output_cost_per_1m, currency, source_url FROM pricing
), changed AS (
    SELECT * EXCLUDE (feed_id, cost, is_valid) FROM $winning_prices WHERE is_valid EXCEPT SELECT * FROM stored
), merged AS (
    SELECT changed.*, CASE WHEN stored.currency IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM changed LEFT JOIN stored USING (model_id, effective_date)
    UNION ALL
    SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (model_id, effective_date)
)
SELECT *, effective_date = max(effective_date) OVER (PARTITION BY model_id) AS is_current FROM merged
