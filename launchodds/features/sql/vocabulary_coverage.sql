-- uses: vocabulary_flags
SELECT field, count(DISTINCT flag)::INT AS n_encoded,
       count(DISTINCT appid) / (SELECT count(*) FROM games) AS coverage,
       (SELECT count(*) FROM games) - count(DISTINCT appid) AS games_uncovered
FROM vocabulary_flags
GROUP BY field
