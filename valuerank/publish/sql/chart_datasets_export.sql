WITH drawn AS (
    SELECT '01' AS chart_id, provider FROM $provider_value_mean
    UNION ALL SELECT '02', provider FROM $speed_cost_points
    UNION ALL SELECT '03', provider FROM $value_score_bars
    UNION ALL SELECT '04', provider FROM $heatmap_cells
    UNION ALL SELECT '05', provider FROM $category_podium
)
SELECT chart_id, provider, row_number() OVER (PARTITION BY chart_id ORDER BY provider) AS legend_position,
       count(*) AS row_count
FROM drawn
GROUP BY chart_id, provider
