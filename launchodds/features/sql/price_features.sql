-- uses: labelled_games
SELECT appid, least(raw, 200) AS price, raw > 200 AS was_capped, (raw = 0)::INT AS is_free,
       (raw > 0)::INT + (raw > 14.99)::INT + (raw > 49.99)::INT + (raw > 84.99)::INT AS price_tier
FROM (SELECT appid, coalesce(price, 0) AS raw FROM labelled_games)
