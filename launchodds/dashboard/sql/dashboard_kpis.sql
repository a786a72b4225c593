-- uses: view_games
SELECT view_id, count(appid) AS games, count(*) FILTER (success = 1) AS successes,
       coalesce(avg(success), 0) AS success_rate, success_rate - 0.163 AS delta_vs_base,
       coalesce(avg(price) FILTER (price > 0), 0) AS avg_paid_price,
       coalesce(floor(median(tag_count)), 0)::INT AS median_tags
FROM (SELECT DISTINCT view_id FROM dashboard_views) LEFT JOIN view_games USING (view_id)
GROUP BY view_id
