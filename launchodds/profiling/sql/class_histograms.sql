-- uses: plain_values
WITH ranges AS (
    SELECT feature, success, count(*) AS size, if(min(value) = max(value), 0.5, 0) AS margin,
           min(value) - margin AS lo, max(value) + margin AS hi, (hi - lo) / 30 AS width
    FROM plain_values
    WHERE feature IN ('price', 'achievements', 'language_count', 'description_length', 'developer_game_count',
                      'audio_language_count', 'genre_count', 'platform_count')
    GROUP BY feature, success
), filled AS (
    SELECT feature, success, least(floor((30 * (value - lo)) / (hi - lo)), 29)::INT AS bin, count(*) AS n
    FROM plain_values JOIN ranges USING (feature, success)
    GROUP BY ALL
)
SELECT feature, success, bin, lo + bin * width AS lower_edge, lower_edge + width AS upper_edge,
       coalesce(n, 0) AS games, games / (size * width) AS density
FROM (SELECT *, unnest(range(30))::INT AS bin FROM ranges) LEFT JOIN filled USING (feature, success, bin)
