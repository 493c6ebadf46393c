SELECT model_id, provider,
       CASE benchmark_name WHEN 'HumanEval' THEN 'coding' WHEN 'MATH' THEN 'math' ELSE 'reasoning' END AS category,
       favg(score) AS category_score
FROM benchmarks JOIN models USING (model_id)
GROUP BY ALL
