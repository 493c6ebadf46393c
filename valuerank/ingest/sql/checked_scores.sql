-- NaN is recognized by its text, as DuckDB trusts Parquet statistics, which leave NaN out.
WITH feed AS (
    SELECT * REPLACE (CASE WHEN score::VARCHAR NOT LIKE '%nan' THEN score END AS score) FROM score_feed
)
SELECT *,
       CASE WHEN recorded_date SIMILAR TO '\d{4}-\d\d-\d\d' THEN TRY_CAST(recorded_date AS DATE) END AS day,
       make_timestamp(epoch_us(received_at))::DATE AS arrival_day,
       coalesce(benchmark_name IN ('MMLU', 'HumanEval', 'MATH', 'GPQA') AND score BETWEEN 0 AND 100
                AND source_url <> '' AND day IS NOT NULL, false) AS is_sound,
       is_sound AND EXISTS (SELECT 1 FROM models WHERE models.model_id = feed.model_id) AS is_valid
FROM feed
