-- NaN is recognized by its text, as DuckDB trusts Parquet statistics, which leave NaN out.
WITH feed AS (
    SELECT * REPLACE (
        CASE WHEN input_cost_per_1m::VARCHAR NOT LIKE '%nan' THEN input_cost_per_1m END AS input_cost_per_1m,
        CASE WHEN output_cost_per_1m::VARCHAR NOT LIKE '%nan' THEN output_cost_per_1m END AS output_cost_per_1m
    )
    FROM price_feed
)
SELECT *,
       CASE WHEN effective_date SIMILAR TO '\d{4}-\d\d-\d\d' THEN TRY_CAST(effective_date AS DATE) END AS day,
       coalesce(input_cost_per_1m >= 0 AND output_cost_per_1m >= 0
                AND currency <> '' AND source_url <> '' AND day IS NOT NULL, false) AS is_sound,
       is_sound AND EXISTS (SELECT 1 FROM models WHERE models.model_id = feed.model_id) AS is_valid
FROM feed
