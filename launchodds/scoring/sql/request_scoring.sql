-- uses: request_vectors
WITH RECURSIVE walk(request_id, node_id) AS (
    SELECT DISTINCT request_id, node_id
    FROM score_requests, model_trees root
    WHERE NOT EXISTS (SELECT * FROM model_trees parent WHERE root.node_id IN (parent.left_id, parent.right_id))
    UNION ALL
    SELECT request_id, if(feature_value < threshold, left_id, right_id)
    FROM walk JOIN model_trees USING (node_id) JOIN request_vectors USING (request_id, feature)
), scored AS (
    SELECT request_id, 1 / (1 + exp(-sum(leaf_value))) AS probability
    FROM walk JOIN model_trees USING (node_id) GROUP BY request_id
)
SELECT request_id, preset, probability, probability >= 0.163 AS above_base,
       CASE WHEN probability >= 0.5 THEN 'strong' WHEN probability >= 0.3 THEN 'above_average'
            WHEN above_base THEN 'slightly_above' ELSE 'below_base' END AS band,
       CASE WHEN abs(probability - 0.163) > 0.25 THEN 'High' WHEN abs(probability - 0.163) > 0.1 THEN 'Medium'
            ELSE 'Low' END AS confidence,
       probability / 0.163 AS lift
FROM scored JOIN (SELECT DISTINCT request_id, preset FROM score_requests) USING (request_id)
