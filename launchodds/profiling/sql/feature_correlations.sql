-- uses: plain_values
WITH wanted AS (
    SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS number
    FROM (SELECT ['price', 'is_free', 'achievements', 'platform_count', 'language_count', 'audio_language_count',
                  'description_length', 'has_website', 'developer_historical_success', 'publisher_historical_success',
                  'developer_game_count', 'genre_count', 'category_count', 'tag_count', 'release_year',
                  'years_since_release'] AS names)
), known AS (
    SELECT appid, feature, value FROM plain_values SEMI JOIN wanted USING (feature) WHERE feature <> 'release_year'
    UNION ALL
    SELECT appid, feature, value FROM calendar_features
        UNPIVOT (value FOR feature IN (release_year, years_since_release))
), measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
           if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
    FROM known a JOIN known b USING (appid)
    GROUP BY ALL
)
SELECT feature_a, feature_b, coalesce(n, 0) AS games, correlation, coalesce(abs(correlation) > 0.7, false) AS is_high
FROM (SELECT a.feature AS feature_a, b.feature AS feature_b FROM wanted a JOIN wanted b ON a.number < b.number)
LEFT JOIN measured USING (feature_a, feature_b)
