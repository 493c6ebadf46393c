SELECT CASE WHEN regexp_matches(source_url, '^https?://') THEN regexp_extract(source_url, '://([^/?#]*)', 1)
            ELSE '(unknown)' END AS host,
       count(*) AS row_count,
       count(*) FILTER (is_valid) AS valid_count,
       count(DISTINCT model_id) FILTER (is_valid) AS model_count,
       count(*) FILTER (is_valid AND arrival_day - day > 30) AS late_count,
       avg(arrival_day - day) FILTER (is_valid) AS avg_lag_days
FROM (SELECT DISTINCT * FROM $checked_scores)
GROUP BY host
