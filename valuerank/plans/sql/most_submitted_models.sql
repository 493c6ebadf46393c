SELECT model_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM score_feed
WHERE model_id <> ''
GROUP BY model_id
QUALIFY 200 * approx_rows >= total_rows
