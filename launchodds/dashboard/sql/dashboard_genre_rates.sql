-- uses: view_games
SELECT view_id, flag, count(*) AS games, sum(success) / count(*) AS success_rate,
       row_number() OVER (PARTITION BY view_id ORDER BY success_rate DESC, flag)::INT AS place,
       success_rate >= whole AS above_average
FROM (SELECT view_id, success, unnest(genres) AS flag FROM view_games)
JOIN (SELECT view_id, sum(success) / count(*) AS whole FROM view_games GROUP BY view_id) USING (view_id)
GROUP BY view_id, flag, whole
HAVING count(*) >= 100
QUALIFY place <= 12
