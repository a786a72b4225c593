-- uses: feature_table
WITH views AS (
    SELECT DISTINCT view_id, year_from, year_to, price_filter, success_filter,
           ['genre_' || replace(lower(label), ' ', '_') FOR label IN coalesce(selected_genres, []) IF label IS NOT NULL]
               AS wanted
    FROM dashboard_views
), described AS (
    SELECT appid, success, release_year, price, tag_count, coalesce(genres, []) AS genres
    FROM feature_table
    LEFT JOIN (SELECT appid, list(flag) AS genres FROM vocabulary_flags WHERE field = 'genres' GROUP BY appid)
        USING (appid)
)
SELECT view_id, described.*
FROM views
JOIN described
    ON release_year BETWEEN coalesce(year_from, 2018) AND coalesce(year_to, 9999)
   AND CASE price_filter WHEN 'free' THEN price = 0 WHEN 'paid' THEN price > 0
                         WHEN 'budget' THEN price > 0 AND price < 15 WHEN 'mid' THEN price >= 15 AND price < 50
                         WHEN 'premium' THEN price >= 50 AND price < 85 WHEN 'aaa' THEN price >= 85 ELSE true END
   AND CASE success_filter WHEN 'successful' THEN success = 1 WHEN 'unsuccessful' THEN success = 0 ELSE true END
   AND (len(wanted) = 0 OR list_has_any(genres, wanted))
