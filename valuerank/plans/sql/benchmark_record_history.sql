WITH daily AS (
    SELECT benchmark_name, recorded_date, model_id, score
    FROM benchmarks
    QUALIFY row_number() OVER (PARTITION BY benchmark_name, recorded_date ORDER BY score DESC, model_id) = 1
), compared AS (
    SELECT *, (SELECT max(score) FROM daily AS earlier
               WHERE earlier.benchmark_name = daily.benchmark_name
                 AND earlier.recorded_date < daily.recorded_date) AS previous_record
    FROM daily
)
SELECT *, lead(recorded_date) OVER (PARTITION BY benchmark_name ORDER BY recorded_date) - recorded_date AS days_held
FROM compared
WHERE previous_record IS NULL OR score > previous_record
