-- uses: view_games
WITH taken AS (
    SELECT view_id, success, least(floor((39 * price) / 100), 38)::INT AS bin
    FROM view_games WHERE price > 0 AND price <= 100
)
SELECT view_id, bin, 100 * bin / 39 AS lower_edge,
       count(*) FILTER (success = 1) AS successful, count(*) FILTER (success = 0) AS unsuccessful
FROM (SELECT view_id, unnest(range(39))::INT AS bin FROM taken GROUP BY view_id HAVING count(*) > 100)
LEFT JOIN taken USING (view_id, bin)
GROUP BY view_id, bin
