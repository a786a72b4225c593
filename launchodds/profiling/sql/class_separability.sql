-- uses: plain_values
WITH classes AS (
    SELECT feature, success, count(*) AS n, avg(value) AS mean, var_samp(value) AS variance
    FROM plain_values GROUP BY ALL
)
SELECT wanted.feature, a.mean AS mean_unsuccessful, b.mean AS mean_successful,
       if(a.n > 1 AND b.n > 1,
          abs(a.mean - b.mean) / greatest(sqrt((a.variance * a.n + b.variance * b.n) / (a.n + b.n)), 0.001),
          NULL) AS cohens_d,
       CASE WHEN cohens_d > 0.3 THEN 'Strong' WHEN cohens_d > 0.15 THEN 'Moderate' ELSE 'Weak' END AS strength
FROM unnest(['price', 'achievements', 'language_count', 'platform_count', 'description_length',
             'developer_historical_success', 'developer_game_count', 'genre_count', 'tag_count', 'has_website'])
    AS wanted(feature)
LEFT JOIN classes a ON a.feature = wanted.feature AND a.success = 0
LEFT JOIN classes b ON b.feature = wanted.feature AND b.success = 1
