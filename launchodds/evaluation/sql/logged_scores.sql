-- uses: labelled_games
SELECT appid, model, fold, success, score
FROM (SELECT DISTINCT * FROM holdout_scores) UNPIVOT (score FOR model IN (score_a AS a, score_b AS b, score_c AS c))
JOIN labelled_games USING (appid)
WHERE NOT isnan(score)
