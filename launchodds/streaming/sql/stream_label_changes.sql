WITH crawls AS (
    SELECT DISTINCT appid, crawled_at, update_id,
           coalesce(positive + coalesce(negative, 0) >= 50 AND positive >= 4 * coalesce(negative, 0), false)::INT
               AS success
    FROM game_updates
    WHERE listed
)
SELECT appid, count(*) AS crawls,
       first(success ORDER BY crawled_at, update_id) AS first_success,
       last(success ORDER BY crawled_at, update_id) AS last_success,
       count(*) FILTER (step = 1) AS gains, count(*) FILTER (step = -1) AS losses
FROM (SELECT *, success - lag(success) OVER (PARTITION BY appid ORDER BY crawled_at, update_id) AS step FROM crawls)
GROUP BY appid
