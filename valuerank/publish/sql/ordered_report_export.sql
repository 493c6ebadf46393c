SELECT 'value_score_ranking' AS report, row_number() OVER (ORDER BY value_rank, model_id) AS position,
       model_id, provider, value_score AS figure
FROM $value_score_ranking
UNION ALL
SELECT 'model_summary', row_number() OVER (ORDER BY model_id), model_id, provider, value_score
FROM $model_summary
UNION ALL
SELECT 'category_top3', row_number() OVER (ORDER BY category, category_rank, model_id), model_id, provider, score
FROM $category_top3
