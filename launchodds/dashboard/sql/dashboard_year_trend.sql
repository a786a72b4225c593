-- uses: view_games
SELECT view_id, year AS release_year, count(*) AS games, avg(success) AS success_rate
FROM (SELECT view_id, success, floor(release_year)::INT AS year FROM view_games)
GROUP BY view_id, year
HAVING count(*) >= 50
QUALIFY count(*) OVER (PARTITION BY view_id) >= 2
