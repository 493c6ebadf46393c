WITH scored AS (
    SELECT model_id, list_sort(list((benchmark_name, recorded_date, score))) AS scores FROM benchmarks GROUP BY ALL
), priced AS (
    SELECT model_id, list_sort(list((effective_date, input_cost_per_1m, output_cost_per_1m))) AS prices
    FROM pricing
    GROUP BY ALL
)
SELECT model_id, provider,
       first(model_id) OVER (PARTITION BY scores, prices ORDER BY release_date, model_id) AS original_model_id,
       count(*) OVER (PARTITION BY scores, prices) AS listing_count
FROM models JOIN scored USING (model_id) JOIN priced USING (model_id)
QUALIFY model_id <> original_model_id
