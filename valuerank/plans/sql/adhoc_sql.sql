WITH per_model AS (
    SELECT provider, year(release_date) AS release_year,
           (SELECT count(*) FROM benchmarks WHERE benchmarks.model_id = models.model_id) AS scores,
           (SELECT sum(score) FROM benchmarks WHERE benchmarks.model_id = models.model_id) AS total,
           (SELECT count(*) FROM pricing WHERE pricing.model_id = models.model_id) AS prices
    FROM models
)
SELECT provider, release_year, count(*) AS model_count,
       count(*) FILTER (scores = 0) AS unscored_models,
       count(*) FILTER (prices = 0) AS unpriced_models,
       sum(scores)::BIGINT AS score_rows,
       sum(prices)::BIGINT AS price_rows,
       sum(total) / sum(scores) AS avg_score
FROM per_model
GROUP BY ALL
