SELECT *, rank() OVER (PARTITION BY category ORDER BY round(category_score, 9) DESC) AS category_rank
FROM $category_avg
