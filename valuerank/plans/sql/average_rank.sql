WITH scores AS (SELECT DISTINCT feed_id, benchmark_name, score FROM $checked_scores)
SELECT *,
       CASE WHEN score IS NOT NULL THEN (rank() OVER whole + count(*) OVER whole) / 2 END AS overall_rank,
       CASE WHEN score IS NOT NULL THEN (rank() OVER same + count(*) OVER same) / 2 END AS benchmark_rank
FROM scores
WINDOW whole AS (ORDER BY score NULLS LAST), same AS (PARTITION BY benchmark_name ORDER BY score NULLS LAST)
