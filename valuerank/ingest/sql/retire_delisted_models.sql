SELECT model_id, provider, CASE WHEN is_listed THEN 'kept' ELSE 'retired' END AS action,
       scores * is_listed::BIGINT AS scores_stored, prices * is_listed::BIGINT AS prices_stored,
       scores - scores_stored AS scores_archived, prices - prices_stored AS prices_archived
FROM (
    SELECT model_id, provider,
           EXISTS (SELECT 1 FROM model_feed WHERE model_feed.model_id = models.model_id) AS is_listed,
           (SELECT count(*) FROM benchmarks WHERE benchmarks.model_id = models.model_id) AS scores,
           (SELECT count(*) FROM pricing WHERE pricing.model_id = models.model_id) AS prices
    FROM models
)
