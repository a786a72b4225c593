-- uses: model_values
SELECT feature, row_number() OVER (ORDER BY position, feature)::INT AS feature_order,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, median(value) AS median_value
FROM model_values
GROUP BY feature, position
