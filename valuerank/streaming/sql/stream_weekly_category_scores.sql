SELECT date_trunc('week', recorded_date)::DATE AS week_start, provider, category,
       count(*) AS score_count, avg(score) AS avg_score, max(score) AS best_score
FROM $enrich_scores_with_model
WHERE feed_id IN (SELECT feed_id FROM $checked_scores WHERE is_valid)
GROUP BY ALL
