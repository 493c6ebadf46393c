-- The merged score table without its ids, which new rows get in no fixed order.
WITH stored AS (
    SELECT model_id, benchmark_name, recorded_date, score, source_url FROM benchmarks
), changed AS (
    SELECT * EXCLUDE (feed_id, is_valid) FROM $winning_scores WHERE is_valid EXCEPT SELECT * FROM stored
)
SELECT changed.*, CASE WHEN stored.score IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM changed LEFT JOIN stored USING (model_id, benchmark_name, recorded_date)
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (model_id, benchmark_name, recorded_date)
