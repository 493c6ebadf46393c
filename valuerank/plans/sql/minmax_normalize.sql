WITH scores AS (
    SELECT DISTINCT feed_id, benchmark_name, CASE WHEN score BETWEEN 0 AND 100 THEN score END AS score
    FROM score_feed
), ranges AS (
    SELECT *, min(score) OVER same AS low, max(score) OVER same AS high
    FROM scores
    WINDOW same AS (PARTITION BY benchmark_name)
)
SELECT feed_id, benchmark_name, score,
       CASE WHEN low = high THEN 0.5 ELSE (score - low) / (high - low) END AS normalized
FROM ranges
