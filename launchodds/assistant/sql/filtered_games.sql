-- uses: question_filters, feature_table
SELECT question_id, top_n, appid, name, success, release_year, price, tag_count
FROM question_filters
JOIN feature_table
    ON (genre_filters = '' OR list_has_all(string_split(flags, ','), string_split(genre_filters, ',')))
   AND (year_filter IS NULL OR release_year = year_filter)
   AND (free_filter IS NULL OR if(free_filter, price = 0, price > 0))
WHERE top_n IS NOT NULL
