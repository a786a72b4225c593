-- uses: fenced_values
SELECT feature, q1, q3, quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99, lower_bound, upper_bound,
       sum(outside)::BIGINT AS n_outliers,
       100 * sum(outside) / count(*) AS pct_outlier,
       coalesce(100 * avg(outside) FILTER (success = 1), 0) AS pct_in_successful,
       coalesce(100 * avg(outside) FILTER (success = 0), 0) AS pct_in_unsuccessful,
       CASE WHEN pct_in_successful > 1.5 * pct_in_unsuccessful THEN 'successful'
            WHEN pct_in_unsuccessful > 1.5 * pct_in_successful THEN 'unsuccessful' ELSE 'balanced' END AS signal_bias,
       avg(value) AS mean_value,
       avg(least(greatest(value, lower_bound, 0), upper_bound)) AS capped_mean,
       max(value) AS max_value,
       CASE WHEN min(value) < max(value) AND skewness(value) > 2 THEN 'log1p'
            WHEN pct_outlier > 5 THEN 'cap_p99' ELSE 'none' END AS treatment
FROM (SELECT *, (value NOT BETWEEN lower_bound AND upper_bound)::INT AS outside FROM fenced_values)
GROUP BY feature, q1, q3, lower_bound, upper_bound
