-- uses: maker_histories
SELECT appid, developer, publisher, developer_games AS developer_game_count,
       coalesce(developer_successes / nullif(developer_games, 0), (SELECT avg(success) FROM releases))
           AS developer_historical_success,
       coalesce(publisher_successes / nullif(publisher_games, 0), (SELECT avg(success) FROM releases))
           AS publisher_historical_success
FROM maker_histories
