SELECT 'score_feed' AS table_name, count(*) AS orphan_count FROM score_feed ANTI JOIN models USING (model_id)
UNION ALL
SELECT 'price_feed', count(*) FROM price_feed ANTI JOIN models USING (model_id)
