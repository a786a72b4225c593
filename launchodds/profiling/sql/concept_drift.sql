-- uses: yearly_trend
SELECT n_years, split_year,
       avg(success_rate) FILTER (release_year <= split_year) AS early_rate,
       avg(success_rate) FILTER (release_year > split_year) AS late_rate,
       late_rate - early_rate AS drift
FROM (SELECT *, count(*) OVER ()::INT AS n_years, list_sort(list(release_year) OVER ())[n_years // 2 + 1] AS split_year
      FROM yearly_trend)
WHERE n_years > 4
GROUP BY n_years, split_year
