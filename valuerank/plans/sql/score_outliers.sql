WITH scores AS (
    SELECT DISTINCT feed_id, model_id, benchmark_name, score
    FROM score_feed
    WHERE score BETWEEN 0 AND 100 AND model_id <> '' AND benchmark_name <> ''
), typical AS (
    SELECT model_id, benchmark_name, median(score) AS median_score, mad(score) AS median_deviation,
           count(*) AS group_size
    FROM scores
    GROUP BY ALL
)
SELECT *
FROM scores JOIN typical USING (model_id, benchmark_name)
WHERE group_size >= 5 AND round(abs(score - median_score), 9) > greatest(10, round(5 * median_deviation, 9))
