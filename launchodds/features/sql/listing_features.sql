-- uses: list_entries
WITH sizes AS (SELECT appid, histogram(field) AS n FROM list_entries GROUP BY appid)
SELECT appid,
       (windows IS TRUE)::INT + (mac IS TRUE)::INT + (linux IS TRUE)::INT AS platform_count,
       coalesce(n['supported_languages'], 0)::INT AS language_count,
       coalesce(n['full_audio_languages'], 0)::INT AS audio_language_count,
       coalesce(n['genres'], 0)::INT AS genre_count,
       (genre_count > 0)::INT AS has_genres,
       coalesce(n['categories'], 0)::INT AS category_count,
       (category_count > 0)::INT AS has_categories,
       coalesce(n['tags'], 0)::INT AS tag_count,
       (tag_count > 0)::INT AS has_tags,
       coalesce(achievements, 0) AS achievements,
       (coalesce(achievements, 0) > 0)::INT AS has_achievements,
       coalesce(length(short_description), 0)::INT AS description_length,
       (coalesce(website, '') <> '')::INT AS has_website
FROM games LEFT JOIN sizes USING (appid)
