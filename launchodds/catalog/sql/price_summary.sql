-- uses: labelled_games
SELECT count(*) FILTER (price = 0) AS free_count,
       100 * free_count / nullif(count(*), 0) AS free_pct,
       avg(price) AS mean_price,
       median(price) AS median_price,
       max(price) AS max_price,
       stddev_samp(price) AS std_price
FROM (SELECT coalesce(price, 0) AS price FROM labelled_games)
