SELECT model_id,
       arg_max(score, recorded_date) FILTER (benchmark_name = 'MMLU') AS mmlu,
       arg_max(score, recorded_date) FILTER (benchmark_name = 'HumanEval') AS humaneval,
       arg_max(score, recorded_date) FILTER (benchmark_name = 'MATH') AS math,
       arg_max(score, recorded_date) FILTER (benchmark_name = 'GPQA') AS gpqa,
       provider
FROM benchmarks JOIN models USING (model_id)
GROUP BY ALL
