SELECT *,
       coalesce(positive, 0) + coalesce(negative, 0) AS review_total_calc,
       positive / nullif(review_total_calc, 0) AS positive_ratio_calc,
       review_total_calc > 0 AS has_reviews_calc,
       coalesce(review_total_calc >= 50 AND 5 * positive >= 4 * review_total_calc, false)::INT AS success
FROM (SELECT * REPLACE (if(isnan(price), NULL, price) AS price, if(isnan(score_rank), NULL, score_rank) AS score_rank)
      FROM games)
