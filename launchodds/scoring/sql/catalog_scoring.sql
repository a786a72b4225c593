-- uses: game_vectors
WITH RECURSIVE walk(appid, node_id) AS (
    SELECT appid, node_id
    FROM games, model_trees root
    WHERE NOT EXISTS (SELECT * FROM model_trees parent WHERE root.node_id IN (parent.left_id, parent.right_id))
    UNION ALL
    SELECT appid, if(feature_value < threshold, left_id, right_id)
    FROM walk JOIN model_trees USING (node_id) JOIN game_vectors USING (appid, feature)
)
SELECT appid, sum(leaf_value) AS margin, 1 / (1 + exp(-margin)) AS probability,
       CASE WHEN probability >= 0.5 THEN 'strong' WHEN probability >= 0.3 THEN 'above_average'
            WHEN probability >= 0.163 THEN 'slightly_above' ELSE 'below_base' END AS band
FROM walk JOIN model_trees USING (node_id)
GROUP BY appid
