WITH every_row AS (
    SELECT 'models' AS table_name, NULL::BIGINT AS id, model_id, release_date AS row_date FROM models
    UNION ALL SELECT 'benchmarks', id, model_id, recorded_date FROM benchmarks
    UNION ALL SELECT 'pricing', id, model_id, effective_date FROM pricing
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY id, model_id) AS row_no,
           count(*) OVER (PARTITION BY table_name) AS size
    FROM every_row
)
SELECT table_name, 'head' AS edge, row_no, id, model_id, row_date FROM numbered WHERE row_no <= 5
UNION ALL
SELECT table_name, 'tail', row_no, id, model_id, row_date FROM numbered WHERE row_no > size - 5
