-- uses: plain_values
SELECT * FROM plain_values
UNION ALL
SELECT appid, success, flag, (field IS NOT NULL)::DOUBLE, 26
FROM (SELECT appid, success, unnest((SELECT list(DISTINCT flag) FROM top_vocabularies)) AS flag FROM feature_table)
LEFT JOIN vocabulary_flags USING (appid, flag)
