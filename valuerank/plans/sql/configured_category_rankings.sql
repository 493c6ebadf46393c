SELECT category, model_id, count(*) AS score_count, favg(score) AS category_score,
       rank() OVER (PARTITION BY category ORDER BY round(favg(score), 9) DESC) AS category_rank
FROM (SELECT DISTINCT * FROM score_feed WHERE score BETWEEN 0 AND 100) AS feed
JOIN models USING (model_id)
JOIN category_map ON list_contains(benchmark_names, benchmark_name)
GROUP BY category, model_id
