WITH past_scores AS (
    SELECT model_id, favg(score) AS score FROM benchmarks WHERE recorded_date <= DATE '2024-12-31' GROUP BY ALL
), past AS (
    SELECT model_id, score / nullif(cost, 0) AS past_value_score,
           rank() OVER (ORDER BY round(score / nullif(cost, 0), 9) DESC NULLS LAST) AS past_rank
    FROM past_scores JOIN $month_end_costs AS costs USING (model_id)
    WHERE month_end = DATE '2024-12-31'
), present AS (
    SELECT model_id, value_score, rank() OVER (ORDER BY value_key DESC NULLS LAST) AS value_rank
    FROM $rated_models
)
SELECT model_id, past_value_score, past_rank, value_score, value_rank, past_rank - value_rank AS rank_change
FROM present LEFT JOIN past USING (model_id)
