-- uses: labelled_games
WITH reviewed AS (
    SELECT review_total_calc AS total, positive_ratio_calc AS ratio FROM labelled_games WHERE has_reviews_calc
), rules(option, min_ratio, min_total) AS (
    SELECT 'option_1_simple', 0.9::DOUBLE, 1::DOUBLE
    UNION ALL SELECT 'option_2_balanced', 0.8::DOUBLE, 50
    UNION ALL SELECT 'option_3_relative', quantile_cont(ratio, 0.75), quantile_cont(total, 0.75) FROM reviewed
)
SELECT option, min_ratio, min_total,
       count(total) AS successful_games,
       100 * count(total) / (SELECT nullif(count(*), 0) FROM games) AS pct_of_dataset,
       min(total) AS min_reviews,
       floor(median(total))::BIGINT AS median_reviews,
       median(ratio) AS median_positive_ratio
FROM rules LEFT JOIN reviewed ON ratio >= min_ratio AND total >= min_total
GROUP BY option, min_ratio, min_total
