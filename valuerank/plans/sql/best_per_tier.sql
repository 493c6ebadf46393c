SELECT price_tier, ranking.* EXCLUDE (value_rank)
FROM $value_score_ranking AS ranking JOIN $latest_pricing AS prices USING (model_id)
QUALIFY row_number() OVER (PARTITION BY price_tier ORDER BY value_rank, model_id) = 1
