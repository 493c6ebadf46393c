WITH metrics AS (
    SELECT model_id, 'score' AS metric, round(avg_benchmark_score, 9) AS x FROM $avg_benchmark_score
    UNION ALL SELECT model_id, 'cost', round(avg_cost_per_1m, 9) FROM $latest_pricing
    UNION ALL SELECT model_id, 'speed', tokens_per_second FROM models
), ranked AS (
    SELECT model_id, metric, (rank() OVER ascending + count(*) OVER ascending) / 2 AS position
    FROM metrics
    WINDOW ascending AS (PARTITION BY metric ORDER BY x)
)
SELECT metric_a, metric_b, count(b.position) AS pair_count,
       nullif(corr(a.position, b.position), 'NaN'::DOUBLE) AS spearman
FROM (VALUES ('cost', 'score'), ('cost', 'speed'), ('score', 'speed')) AS pairs (metric_a, metric_b)
LEFT JOIN ranked AS a ON a.metric = metric_a
LEFT JOIN ranked AS b ON b.metric = metric_b AND b.model_id = a.model_id
GROUP BY ALL
