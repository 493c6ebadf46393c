WITH changed AS (SELECT * FROM $winning_models EXCEPT SELECT * FROM models)
SELECT *, CASE WHEN model_id IN (SELECT model_id FROM models) THEN 'updated' ELSE 'inserted' END AS action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM models ANTI JOIN changed USING (model_id)
