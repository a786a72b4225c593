-- uses: labelled_games, post_launch_measures
WITH measured AS (
    SELECT column_name, if(min(value) < max(value) AND min(success) < max(success), corr(value, success), NULL)
        AS correlation
    FROM (SELECT appid, COLUMNS('^eda_')::DOUBLE FROM post_launch_measures)
        UNPIVOT (value FOR column_name IN (COLUMNS('^eda_')))
    JOIN labelled_games USING (appid)
    GROUP BY column_name
)
SELECT column_name, correlation,
       CASE WHEN abs(correlation) > 0.3 THEN 'HIGH' WHEN abs(correlation) > 0.15 THEN 'moderate' ELSE 'low' END AS risk
FROM (SELECT count(COLUMNS('^eda_')) FROM post_launch_measures) UNPIVOT (n FOR column_name IN (COLUMNS(*)))
LEFT JOIN measured USING (column_name)
