WITH scores AS (
    SELECT DISTINCT feed_id, model_id, day AS recorded_date, score
    FROM $checked_scores
    WHERE score BETWEEN 0 AND 100 AND day IS NOT NULL
)
SELECT scores.*, effective_date AS price_date, avg_cost_per_1m,
       score / nullif(avg_cost_per_1m, 0) AS score_per_dollar
FROM scores
ASOF LEFT JOIN $price_timeline AS prices ON prices.model_id = scores.model_id AND recorded_date >= effective_date
