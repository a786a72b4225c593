-- uses: releases
SELECT appid,
       count(*) OVER developed AS developer_prior_games,
       count(*) OVER published AS publisher_prior_games,
       coalesce(avg(success) OVER developed, avg(success) OVER market) AS developer_rate,
       coalesce(avg(success) OVER published, avg(success) OVER market) AS publisher_rate,
       avg(success) OVER market AS market_rate
FROM releases
WHERE day IS NOT NULL
WINDOW developed AS (PARTITION BY developer ORDER BY day GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       published AS (PARTITION BY publisher ORDER BY day GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       market AS (ORDER BY day GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
