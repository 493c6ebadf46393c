WITH mentions AS (
    SELECT 'score_feed' AS table_name, feed_id, model_id FROM score_feed
    UNION ALL SELECT 'price_feed', feed_id, model_id FROM price_feed
)
SELECT table_name, feed_id, model_id, count(*) AS copies,
       coalesce(model_id IN (SELECT model_id FROM model_feed WHERE model_id <> ''), false) AS model_pending
FROM mentions ANTI JOIN models USING (model_id)
GROUP BY table_name, feed_id, model_id
