SELECT category, model_id, provider, category_score AS score, category_rank
FROM $ranked_category_scores
WHERE category_rank <= 3
