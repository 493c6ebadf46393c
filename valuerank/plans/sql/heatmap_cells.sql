WITH cells AS (
    SELECT model_id, provider,
           unnest(['MMLU', 'HumanEval', 'MATH', 'GPQA']) AS benchmark_name,
           unnest(range(1, 5)) AS column_no,
           unnest([mmlu, humaneval, math, gpqa]) AS score
    FROM $benchmark_matrix
)
SELECT *,
       CASE WHEN score < 30 THEN 0 ELSE (score - 30) / 70 END AS intensity,
       round(CAST(score AS DECIMAL(38, 9)), 1)::VARCHAR AS label
FROM cells
