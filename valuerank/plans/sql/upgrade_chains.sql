WITH RECURSIVE rated AS $rated_models,
links AS (
    SELECT own.model_id, arg_min(later.model_id, (later.release_date, later.model_id)) AS next_model_id
    FROM rated AS own
    LEFT JOIN rated AS later
      ON later.provider = own.provider AND later.release_date > own.release_date
     AND later.score_key > own.score_key AND later.cost_key <= own.cost_key
    GROUP BY own.model_id
), walk AS (
    SELECT model_id, next_model_id, model_id AS reached, 0::BIGINT AS hops FROM links
    UNION ALL
    SELECT walk.model_id, walk.next_model_id, links.next_model_id, hops + 1
    FROM walk JOIN links ON links.model_id = reached
    WHERE links.next_model_id IS NOT NULL
)
SELECT model_id, next_model_id, arg_max(reached, hops) AS final_model_id, max(hops) AS hop_count
FROM walk
GROUP BY ALL
