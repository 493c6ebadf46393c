SELECT upper(category[1]) || category[2:] AS category_label, category_rank, model_id, provider, score,
       replace(model_id, '-', chr(10)) AS label
FROM $category_top3
QUALIFY model_id = min(model_id) OVER (PARTITION BY category, category_rank)
