SELECT provider, model_count,
       first(provider) OVER commonest AS usual_provider,
       first(model_count) OVER commonest AS usual_model_count
FROM $distinct_providers
WINDOW commonest AS (PARTITION BY lower(trim(provider, ' ')) ORDER BY model_count DESC, provider)
QUALIFY provider <> usual_provider
