-- uses: plain_values
WITH wanted AS (
    SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS number
    FROM (SELECT ['price', 'achievements', 'language_count', 'description_length', 'developer_game_count',
                  'audio_language_count', 'genre_count', 'platform_count'] AS names)
)
SELECT feature,
       CASE WHEN count(value) < 3 THEN NULL WHEN min(value) = max(value) THEN 0 ELSE skewness(value) END AS skewness,
       coalesce(abs(skewness) > 2, false) AS needs_log,
       if(number <= 5 AND skewness > 1.5 AND min(value) >= 0, skewness(ln(1 + abs(value))), NULL) AS log_skewness
FROM wanted LEFT JOIN plain_values USING (feature)
GROUP BY feature, number
