SELECT category, model_id, provider, model_name,
       round(CAST(category_score AS DECIMAL(38, 9)), 2)::DOUBLE AS category_score,
       category_rank
FROM $ranked_category_scores AS ranked JOIN models USING (model_id, provider)
