-- uses: model_values
WITH training AS (
    SELECT feature, value FROM model_values WHERE appid IN (SELECT appid FROM feature_table WHERE release_year < 2022)
), shapes AS (
    SELECT feature, coalesce(min(value) < max(value) AND skewness(value) > 2 AND min(value) >= 0, false) AS logged
    FROM training GROUP BY feature
), after_log AS (
    SELECT feature, logged, if(logged, ln(1 + abs(value)), value) AS x FROM training JOIN shapes USING (feature)
), caps AS (
    SELECT feature, if(count(DISTINCT x) > 2, quantile_cont(x, 0.99), NULL) AS cap FROM after_log GROUP BY feature
)
SELECT feature, logged, cap, avg(y) AS center, if(min(y) = max(y), 1, stddev_pop(y)) AS scale
FROM (SELECT *, least(x, cap) AS y FROM after_log JOIN caps USING (feature))
GROUP BY feature, logged, cap
