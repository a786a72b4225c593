WITH deciding AS (
    SELECT * FROM game_updates
    QUALIFY row_number() OVER (PARTITION BY appid ORDER BY crawled_at DESC, update_id DESC) = 1
)
SELECT appid, name, release_date, if(isnan(price), NULL, price) AS price, developers, publishers, genres, positive,
       negative,
       coalesce(positive + coalesce(negative, 0) >= 50 AND positive >= 4 * coalesce(negative, 0), false)::INT
           AS success,
       update_id
FROM (SELECT * FROM deciding WHERE listed UNION ALL BY NAME SELECT * FROM games ANTI JOIN deciding USING (appid))
