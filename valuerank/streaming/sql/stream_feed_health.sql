SELECT window_start, count(*) AS row_count, count(*) FILTER (NOT is_valid) AS invalid_count,
       invalid_count / row_count AS invalid_share
FROM (SELECT arrival_day - unnest(range(7))::INT AS window_start, is_valid FROM $checked_scores)
GROUP BY window_start
