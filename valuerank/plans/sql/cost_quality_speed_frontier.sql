WITH rated AS $rated_models
SELECT model_id, provider, avg_cost_per_1m, avg_benchmark_score, tokens_per_second
FROM rated AS own
ANTI JOIN rated AS rival
  ON rival.cost_key <= own.cost_key AND rival.score_key >= own.score_key
 AND rival.tokens_per_second >= own.tokens_per_second
 AND (rival.cost_key, rival.score_key, rival.tokens_per_second)
     <> (own.cost_key, own.score_key, own.tokens_per_second)
