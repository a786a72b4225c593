-- uses: feature_table
WITH fitting(topic, item, success) AS (
    SELECT 'genre', flag, success FROM feature_table JOIN vocabulary_flags USING (appid) WHERE field = 'genres'
    UNION ALL SELECT 'price', if(price = 0, 'free', 'paid'), success FROM feature_table WHERE price >= 0
    UNION ALL SELECT 'price', CASE WHEN price < 15 THEN 'budget' WHEN price < 50 THEN 'mid'
                                   WHEN price < 85 THEN 'premium' ELSE 'aaa' END, success
              FROM feature_table WHERE price > 0
    UNION ALL SELECT 'developer', CASE WHEN developer_historical_success = 0 THEN 'none'
                                       WHEN developer_historical_success < 0.5 THEN 'some' ELSE 'strong' END, success
              FROM feature_table
    UNION ALL SELECT 'platform', platform_count::VARCHAR, success FROM feature_table WHERE platform_count > 0
    UNION ALL SELECT 'year', floor(release_year)::INT::VARCHAR, success FROM feature_table
    UNION ALL SELECT 'language', CASE WHEN language_count > 10 THEN '11+' WHEN language_count > 5 THEN '6-10'
                                      WHEN language_count > 1 THEN '2-5' ELSE '1' END, success
              FROM feature_table WHERE language_count > 0
    UNION ALL SELECT 'tags', CASE WHEN tag_count > 10 THEN '11+' WHEN tag_count > 0 THEN '1-10' ELSE '0' END, success
              FROM feature_table
)
SELECT topic, item, count(*) AS games, sum(success)::BIGINT AS successes, avg(success) AS success_rate
FROM fitting
GROUP BY topic, item
HAVING count(*) >= CASE topic WHEN 'genre' THEN 500 WHEN 'year' THEN 200 ELSE 1 END
QUALIFY topic <> 'year' OR row_number() OVER (PARTITION BY topic ORDER BY try_cast(item AS INT) DESC) <= 10
