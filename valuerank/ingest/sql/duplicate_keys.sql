WITH keyed AS (
    SELECT 'model_feed' AS table_name, model_id, NULL AS benchmark_name, NULL AS key_date, feed_id,
           dense_rank() OVER (ORDER BY provider, model_name, version, release_date, context_window_tokens,
                                       tokens_per_second) AS variant
    FROM model_feed
    WHERE model_id <> ''
    UNION ALL
    SELECT 'score_feed', model_id, benchmark_name, recorded_date, feed_id,
           dense_rank() OVER (ORDER BY score, source_url)
    FROM score_feed
    WHERE model_id <> '' AND benchmark_name <> '' AND recorded_date <> ''
    UNION ALL
    SELECT 'price_feed', model_id, NULL, effective_date, feed_id,
           dense_rank() OVER (ORDER BY input_cost_per_1m, output_cost_per_1m, currency, source_url)
    FROM price_feed
    WHERE model_id <> '' AND effective_date <> ''
)
SELECT table_name, model_id, benchmark_name, key_date, count(*) AS row_count,
       count(DISTINCT feed_id) AS delivery_count, count(DISTINCT variant) AS variant_count,
       max(feed_id) AS last_feed_id
FROM keyed
GROUP BY ALL
HAVING count(*) > 1
