-- uses: list_entries
SELECT *,
       CASE field WHEN 'genres' THEN 'genre_' WHEN 'categories' THEN 'cat_' ELSE 'tag_' END
           || regexp_replace(lower(if(field = 'genres', entry, replace(entry, '''', ''))), '[ -]', '_', 'g') AS flag
FROM list_entries
WHERE field IN ('genres', 'categories', 'tags')
