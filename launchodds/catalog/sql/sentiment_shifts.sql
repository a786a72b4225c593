WITH crawls AS (
    SELECT DISTINCT appid, crawled_at, update_id, positive, negative, positive + negative AS total,
           (positive + negative >= 50 AND positive >= 4 * negative)::INT AS success
    FROM game_updates
    WHERE listed AND positive + negative IS NOT NULL
), pairs AS (
    SELECT *, lag(crawls) OVER (PARTITION BY appid ORDER BY crawled_at, update_id) AS earlier FROM crawls
), waves AS (
    SELECT update_id, earlier.update_id AS previous_update_id, appid, crawled_at::DATE AS day,
           total - earlier.total AS new_reviews, earlier.positive / earlier.total AS prior_ratio,
           (positive - earlier.positive) / new_reviews AS recent_ratio, recent_ratio - prior_ratio AS shift,
           success - earlier.success AS label_change
    FROM pairs
    WHERE positive >= earlier.positive AND negative >= earlier.negative
      AND earlier.total >= 50 AND total - earlier.total >= 50
)
SELECT * FROM waves WHERE round(abs(shift), 9) >= 0.2
