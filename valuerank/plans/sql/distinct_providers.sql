SELECT provider, count(*) AS model_count, row_number() OVER (ORDER BY provider) AS position
FROM models
GROUP BY provider
