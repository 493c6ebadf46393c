SELECT model_id, count(*) AS score_count, avg(score) AS avg_benchmark_score, avg_cost_per_1m,
       avg(score) / nullif(avg_cost_per_1m, 0) AS value_score
FROM $stream_score_ingest AS scores JOIN $stream_latest_pricing AS prices USING (model_id)
GROUP BY model_id, avg_cost_per_1m
