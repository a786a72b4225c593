-- uses: feature_table, genre_labels
WITH labelled AS (
    SELECT appid, string_agg(label, ', ' ORDER BY flag) AS labels
    FROM vocabulary_flags JOIN genre_labels USING (flag) GROUP BY appid
)
SELECT f.name, appid, success, release_year, f.price,
       if(f.price = 0, 'Free', '$' || f.price::VARCHAR::DECIMAL(18, 2)) AS price_text,
       developer_historical_success, publisher_historical_success, tag_count, f.achievements, language_count,
       concat_ws(', ', if(windows, 'Windows', NULL), if(mac, 'Mac', NULL), if(linux, 'Linux', NULL)) AS platforms,
       coalesce(labels, '') AS genres
FROM feature_table f JOIN games USING (appid) LEFT JOIN labelled USING (appid)
WHERE f.name IS NOT NULL
QUALIFY appid = min(appid) OVER (PARTITION BY f.name)
