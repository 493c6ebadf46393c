SELECT provider, avg(value_score) AS value_mean, median(value_score) AS value_median,
       stddev_samp(value_score) AS value_std, count(value_score) AS value_count
FROM $rated_models
GROUP BY provider
