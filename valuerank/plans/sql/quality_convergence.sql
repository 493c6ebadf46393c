SELECT category, date_trunc('quarter', release_date)::DATE AS release_quarter,
       count(*) AS model_count,
       avg(category_score) AS mean_score,
       stddev_samp(category_score) AS std_score,
       quantile_cont(category_score, 0.1) AS p10_score,
       quantile_cont(category_score, 0.9) AS p90_score,
       max(category_score) AS best_score
FROM $category_avg AS scores JOIN models USING (model_id)
GROUP BY ALL
