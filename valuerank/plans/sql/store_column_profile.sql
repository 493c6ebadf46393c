WITH cells AS (
    SELECT 'models' AS table_name, *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM models) ON COLUMNS(*) INTO NAME column_name VALUE cell)
    UNION ALL
    SELECT 'benchmarks', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM benchmarks) ON COLUMNS(*))
    UNION ALL
    SELECT 'pricing', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM pricing) ON COLUMNS(*))
), typed AS (
    SELECT table_name, column_name, cell,
           CASE WHEN data_type IN ('BIGINT', 'DOUBLE') THEN cell::DOUBLE END AS number,
           CASE WHEN number IS NULL THEN cell END AS text,
           count(cell) OVER (PARTITION BY table_name, column_name, number, text) AS frequency
    FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
    WHERE table_name IN ('models', 'benchmarks', 'pricing')
)
SELECT table_name, column_name, count(cell) AS row_count,
       count(DISTINCT number) + count(DISTINCT text) AS distinct_count, max(frequency) AS top_count,
       min(text) AS min_text, max(text) AS max_text, min(number) AS min_value, max(number) AS max_value,
       avg(number) AS mean_value, median(number) AS median_value, stddev_samp(number) AS std_value
FROM typed
GROUP BY table_name, column_name
