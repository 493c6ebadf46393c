WITH means AS (SELECT provider, favg(value_score) AS avg_value_score FROM $rated_models GROUP BY provider)
SELECT *,
       row_number() OVER (ORDER BY round(avg_value_score, 9) NULLS LAST, provider) AS position,
       round(CAST(avg_value_score AS DECIMAL(38, 9)), 2)::VARCHAR AS label
FROM means
