WITH delivered AS (
    SELECT 'model_feed' AS table_name, * FROM model_feed
    UNION ALL BY NAME SELECT 'score_feed' AS table_name, * FROM score_feed
    UNION ALL BY NAME SELECT 'price_feed' AS table_name, * FROM price_feed
), cells AS (
    SELECT *, TRY_CAST(cell AS DOUBLE) AS number,
           coalesce(cell <> '' AND NOT (cell = 'nan' AND column_name SIMILAR TO 'score|.*_per_.*'), false) AS is_set
    FROM (SELECT COLUMNS(*)::VARCHAR FROM delivered)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
), rules (table_name, rule, names) AS (
    VALUES ('model_feed', 'required', ['model_id', 'provider', 'model_name', 'version', 'release_date',
                                       'context_window_tokens', 'tokens_per_second']),
           ('model_feed', 'range', ['context_window_tokens', 'tokens_per_second']),
           ('model_feed', 'date', ['release_date']),
           ('score_feed', 'required', ['model_id', 'benchmark_name', 'score', 'source_url', 'recorded_date']),
           ('score_feed', 'range', ['score']),
           ('score_feed', 'domain', ['benchmark_name']),
           ('score_feed', 'date', ['recorded_date']),
           ('score_feed', 'reference', ['model_id']),
           ('price_feed', 'required', ['model_id', 'input_cost_per_1m', 'output_cost_per_1m', 'currency',
                                       'effective_date', 'source_url']),
           ('price_feed', 'range', ['input_cost_per_1m', 'output_cost_per_1m']),
           ('price_feed', 'date', ['effective_date']),
           ('price_feed', 'reference', ['model_id'])
)
SELECT table_name, column_name, rule,
       count(*) FILTER (CASE
           WHEN rule = 'required' THEN NOT is_set
           WHEN is_set IS NOT TRUE THEN false
           WHEN rule = 'domain' THEN cell NOT IN ('MMLU', 'HumanEval', 'MATH', 'GPQA')
           WHEN rule = 'date' THEN cell NOT SIMILAR TO '\d{4}-\d\d-\d\d' OR TRY_CAST(cell AS DATE) IS NULL
           WHEN rule = 'reference' THEN cell NOT IN (SELECT model_id FROM models)
           WHEN table_name = 'model_feed' THEN number <= 0
           WHEN table_name = 'score_feed' THEN number NOT BETWEEN 0 AND 100
           ELSE number < 0
       END) AS violations,
       count(is_set) AS rows_checked
FROM (SELECT table_name, rule, unnest(names) AS column_name FROM rules) AS checks
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, rule
