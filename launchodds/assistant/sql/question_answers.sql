-- uses: question_topics, filtered_games, topic_success_rates
WITH asked AS (SELECT * FROM question_topics JOIN question_filters USING (question_id))
SELECT question_id, 'overall' AS block, 'all' AS item, (SELECT count(*) FROM feature_table) AS games,
       (SELECT count(*) FROM feature_table WHERE success = 1) AS successes
FROM question_filters
UNION ALL
SELECT question_id, 'game_lookup', name, 1, success FROM question_game_lookup JOIN feature_table USING (appid, name)
UNION ALL
SELECT question_id, 'top_n', 'matches', count(appid), count(*) FILTER (success = 1)
FROM asked LEFT JOIN filtered_games USING (question_id)
WHERE topic = 'top_n'
GROUP BY question_id
UNION ALL
SELECT question_id, topic, item, games, successes
FROM asked JOIN topic_success_rates USING (topic)
WHERE CASE topic WHEN 'genre' THEN top_n IS NULL WHEN 'price' THEN top_n IS NULL
                 WHEN 'year' THEN top_n IS NULL AND year_filter IS NULL ELSE true END
UNION ALL
SELECT question_id, 'year', year_filter::VARCHAR, count(*), count(*) FILTER (success = 1)
FROM asked JOIN feature_table ON release_year = year_filter
WHERE topic = 'year' AND top_n IS NULL
GROUP BY question_id, year_filter
