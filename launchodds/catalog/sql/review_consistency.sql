-- uses: labelled_games
SELECT count(*) AS games,
       count(*) FILTER (num_reviews_total IS DISTINCT FROM review_total_calc) AS inconsistent_total,
       count(*) FILTER (num_reviews_total > 0 AND review_total_calc = 0) AS inconsistent_zero
FROM labelled_games
