-- uses: filtered_games
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY tag_count DESC, appid)::INT AS place,
       appid, name, release_year, price, tag_count, count(*) OVER (PARTITION BY question_id) AS successful_matches
FROM filtered_games
WHERE success = 1
QUALIFY place <= top_n
