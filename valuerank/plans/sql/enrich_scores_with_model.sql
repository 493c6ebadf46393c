SELECT DISTINCT feed_id, model_id, provider, benchmark_name,
       CASE WHEN benchmark_name = 'HumanEval' THEN 'coding'
            WHEN benchmark_name IN ('MMLU', 'GPQA') THEN 'reasoning'
            WHEN benchmark_name = 'MATH' THEN 'math'
            ELSE 'other' END AS category,
       score,
       day AS recorded_date,
       day - release_date AS days_since_release
FROM $checked_scores AS feed JOIN models USING (model_id)
