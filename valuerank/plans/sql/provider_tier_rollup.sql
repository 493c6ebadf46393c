SELECT ['provider_tier', 'provider', 'tier', 'total'][grouping(provider, price_tier) + 1] AS level,
       coalesce(provider, '(all)') AS provider,
       coalesce(price_tier, '(all)') AS price_tier,
       count(*) AS model_count,
       count(*) FILTER (cost_key = 0) AS free_count,
       avg(avg_benchmark_score) AS avg_benchmark_score,
       avg(avg_cost_per_1m) AS avg_cost_per_1m,
       avg(value_score) AS avg_value_score
FROM $rated_models
GROUP BY CUBE (provider, price_tier)
HAVING count(*) > 0
