-- uses: labelled_games
WITH review_bins(bin, above, up_to) AS (
    VALUES ('0', -1, 0), ('1-4', 0, 4), ('5-9', 4, 9), ('10-24', 9, 24), ('25-49', 24, 49), ('50-99', 49, 99),
           ('100-499', 99, 499), ('500-999', 499, 999), ('1000+', 999, 1e19)
), price_bins(bin, above, up_to) AS (
    VALUES ('Free', -1e0, 0e0), ('Budget (<$15)', 0, 14.99), ('Mid ($15-$50)', 14.99, 49.99),
           ('Premium ($50-$85)', 49.99, 84.99), ('AAA ($85+)', 84.99, 9999)
), bins AS (
    SELECT 'reviews' AS summary, * FROM review_bins
    UNION ALL SELECT unnest(['price', 'price_reviewed']), * FROM price_bins
), measured AS (
    SELECT 'reviews' AS kind, review_total_calc::DOUBLE AS x, * FROM labelled_games
    UNION ALL SELECT 'price', price, * FROM labelled_games
    UNION ALL SELECT 'price_reviewed', price, * FROM labelled_games WHERE review_total_calc >= 50
)
SELECT summary, bin, count(appid) AS games, avg(success) AS success_rate, median(review_total_calc) AS median_reviews,
       median(positive_ratio_calc) AS median_positive_ratio, median(price) AS median_price
FROM bins LEFT JOIN measured ON kind = summary AND x >= 0 AND x > above AND x <= up_to
GROUP BY summary, bin
