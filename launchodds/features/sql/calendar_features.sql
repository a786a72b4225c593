-- uses: release_days
SELECT appid,
       year(day)::INT AS release_year,
       month(day)::INT AS release_month,
       (isodow(day) - 1)::INT AS release_day_of_week,
       quarter(day)::INT AS release_quarter,
       coalesce(release_month IN (6, 11, 12), false)::INT AS released_in_sale_month,
       2025 - release_year AS years_since_release
FROM release_days
