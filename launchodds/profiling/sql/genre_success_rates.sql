-- uses: labelled_games, vocabulary_flags, genre_labels
SELECT flag, label, count(*) AS games, sum(success)::BIGINT AS successes, avg(success) AS success_rate,
       success_rate >= (SELECT avg(success) FROM labelled_games) AS above_average
FROM vocabulary_flags JOIN genre_labels USING (flag) JOIN labelled_games USING (appid)
GROUP BY flag, label
HAVING count(*) >= 30
