SELECT model_id, count(*) AS score_count, favg(score) AS avg_benchmark_score
FROM benchmarks
GROUP BY model_id
