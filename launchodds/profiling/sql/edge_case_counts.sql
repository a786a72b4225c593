-- uses: listing_features, price_features, release_days
SELECT edge_case, games
FROM (SELECT count(*) FILTER (genre_count = 0) AS no_genres,
             count(*) FILTER (category_count = 0) AS no_categories,
             count(*) FILTER (tag_count = 0) AS no_tags,
             count(*) FILTER (platform_count = 0) AS no_platform,
             count(*) FILTER (was_capped) AS price_over_200,
             count(*) FILTER (achievements = 0) AS no_achievements,
             count(*) FILTER (description_length = 0) AS no_description,
             count(*) FILTER (day IS NULL) AS no_release_date
      FROM listing_features JOIN price_features USING (appid) JOIN release_days USING (appid))
UNPIVOT (games FOR edge_case IN (COLUMNS(*)))
