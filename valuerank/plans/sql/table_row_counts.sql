SELECT 'models' AS table_name, count(*) AS row_count FROM models
UNION ALL SELECT 'benchmarks', count(*) FROM benchmarks
UNION ALL SELECT 'pricing', count(*) FROM pricing
