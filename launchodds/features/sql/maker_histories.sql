-- uses: releases
SELECT appid, developer, publisher,
       count(*) OVER developed AS developer_games,
       coalesce(sum(success) OVER developed, 0)::BIGINT AS developer_successes,
       count(*) OVER published AS publisher_games,
       coalesce(sum(success) OVER published, 0)::BIGINT AS publisher_successes
FROM releases
WINDOW developed AS (PARTITION BY developer ORDER BY day NULLS LAST, appid
       ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW),
       published AS (PARTITION BY publisher ORDER BY day NULLS LAST, appid ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
