-- uses: feature_table
SELECT appid, success, feature, value,
       list_position(['price', 'is_free', 'price_tier', 'required_age', 'achievements', 'has_achievements',
                      'platform_count', 'language_count', 'audio_language_count', 'release_year', 'release_month',
                      'release_day_of_week', 'release_quarter', 'released_in_sale_month', 'description_length',
                      'has_website', 'developer_historical_success', 'publisher_historical_success',
                      'developer_game_count', 'genre_count', 'has_genres', 'category_count', 'has_categories',
                      'tag_count', 'has_tags'], feature) AS position
FROM (SELECT appid, success,
             COLUMNS(lambda c: c NOT IN ('appid', 'success', 'name', 'flags') AND c NOT LIKE 'eda%')::DOUBLE
      FROM feature_table) UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (appid, success))))
