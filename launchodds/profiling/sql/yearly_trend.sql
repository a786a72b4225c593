-- uses: labelled_games, calendar_features
SELECT release_year, count(*) AS games, sum(success)::BIGINT AS successes, avg(success) AS success_rate
FROM labelled_games JOIN calendar_features USING (appid)
WHERE release_year IS NOT NULL
GROUP BY release_year
HAVING count(*) >= 20
