WITH converted AS (
    SELECT model_id, provider, pricing.currency, avg_benchmark_score AS score, avg_cost_per_1m AS cost,
           CASE WHEN upper(trim(pricing.currency, ' ')) = 'USD' THEN 1::DOUBLE ELSE (
               SELECT arg_max(usd_per_unit, (rate_date, rate_id))
               FROM exchange_rates AS rates
               WHERE upper(trim(rates.currency, ' ')) = upper(trim(pricing.currency, ' '))
                 AND rate_date <= pricing.effective_date AND isfinite(usd_per_unit) AND usd_per_unit > 0
                 AND usd_per_unit::VARCHAR NOT LIKE '%nan'
           ) END AS usd_rate
    FROM $rated_models AS rated JOIN pricing USING (model_id, effective_date)
), valued AS (
    SELECT *, CAST(score / nullif(usd_rate * cost, 0) AS DECIMAL(38, 9)) AS value_key FROM converted
)
SELECT model_id, provider, currency, usd_rate,
       round(CAST(score AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_benchmark_score,
       round(CAST(usd_rate * cost AS DECIMAL(38, 9)), 4)::DOUBLE AS usd_cost_per_1m,
       round(value_key, 4)::DOUBLE AS value_score,
       rank() OVER (ORDER BY value_key DESC NULLS LAST) AS value_rank
FROM valued
