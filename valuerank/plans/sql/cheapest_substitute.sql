WITH rated AS $rated_models
SELECT own.model_id, own.avg_cost_per_1m,
       arg_min(other.model_id, (other.cost_key, -other.score_key, other.model_id)) AS substitute_id,
       min(other.avg_cost_per_1m) AS substitute_cost,
       100 * (own.avg_cost_per_1m - substitute_cost) / own.avg_cost_per_1m AS saving_pct
FROM rated AS own
LEFT JOIN (SELECT * FROM rated WHERE cost_key > 0) AS other
  ON other.cost_key < own.cost_key AND other.score_key >= own.score_key
 AND other.context_window_tokens >= own.context_window_tokens
GROUP BY own.model_id, own.avg_cost_per_1m
