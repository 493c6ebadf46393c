WITH scores AS (
    SELECT model_id, favg(score) AS score FROM $winning_scores GROUP BY model_id
), costs AS (
    SELECT model_id, arg_max(cost, effective_date) AS cost FROM $winning_prices GROUP BY model_id
), valued AS (
    SELECT model_id, provider, model_name, CAST(score / nullif(cost, 0) AS DECIMAL(38, 9)) AS value_key
    FROM $winning_models AS loaded JOIN scores USING (model_id) JOIN costs USING (model_id)
)
SELECT model_id, provider, model_name, round(value_key, 4)::DOUBLE AS value_score,
       rank() OVER (ORDER BY value_key DESC NULLS LAST) AS value_rank
FROM valued
