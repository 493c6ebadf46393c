WITH ranked AS (
    SELECT model_id, benchmark_name, (rank() OVER ascending + count(*) OVER ascending) / 2 AS position
    FROM (SELECT model_id, benchmark_name, round(favg(score), 9) AS cell FROM benchmarks GROUP BY ALL)
    WINDOW ascending AS (PARTITION BY benchmark_name ORDER BY cell)
), names AS (
    SELECT DISTINCT benchmark_name AS name FROM benchmarks
)
SELECT one.name AS benchmark_a, other.name AS benchmark_b, count(b.position) AS pair_count,
       nullif(corr(a.position, b.position), 'NaN'::DOUBLE) AS spearman
FROM names AS one
JOIN names AS other ON one.name < other.name
JOIN ranked AS a ON a.benchmark_name = one.name
LEFT JOIN ranked AS b ON b.benchmark_name = other.name AND b.model_id = a.model_id
GROUP BY ALL
