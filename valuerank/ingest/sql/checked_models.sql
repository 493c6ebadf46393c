-- NaN is recognized by its text, as DuckDB trusts Parquet statistics, which leave NaN out.
WITH feed AS (
    SELECT * REPLACE (
        CASE WHEN tokens_per_second::VARCHAR NOT LIKE '%nan' THEN tokens_per_second END AS tokens_per_second
    )
    FROM model_feed
)
SELECT *,
       CASE WHEN release_date SIMILAR TO '\d{4}-\d\d-\d\d' THEN TRY_CAST(release_date AS DATE) END AS day,
       coalesce(model_id <> '' AND provider <> '' AND model_name <> '' AND version <> '' AND day IS NOT NULL
                AND context_window_tokens > 0 AND tokens_per_second > 0, false) AS is_valid
FROM feed
