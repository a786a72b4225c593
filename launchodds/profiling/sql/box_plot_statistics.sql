-- uses: fenced_values
WITH whiskers AS (
    SELECT feature, least(min(value) FILTER (value >= lower_bound), q1) AS whisker_low,
           greatest(max(value) FILTER (value <= upper_bound), q3) AS whisker_high
    FROM fenced_values GROUP BY feature, q1, q3
)
SELECT feature, q1, median(value) AS median_value, q3, whisker_low, whisker_high,
       count(*) FILTER (value < whisker_low) AS fliers_low, count(*) FILTER (value > whisker_high) AS fliers_high
FROM fenced_values JOIN whiskers USING (feature)
GROUP BY ALL
