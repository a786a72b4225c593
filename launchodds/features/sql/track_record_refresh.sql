-- uses: labelled_games, catalog_upsert
WITH versions AS (
    SELECT 'old' AS version, appid, developers, publishers, release_date, success FROM labelled_games
    UNION ALL SELECT 'new', appid, developers, publishers, release_date, success FROM catalog_upsert
), roles AS (
    SELECT version, appid, role, success,
           if(regexp_full_match(release_date, '\d{4}-\d\d-\d\d') AND release_date >= '0001',
              try_cast(release_date AS DATE), NULL) AS day,
           regexp_extract(text, $$(?s:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")$$) AS first_item,
           regexp_replace(text, $$(?s:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")$$, '""', 'g') AS skeleton,
           if(regexp_full_match(skeleton, '\s*\[\s*""\s*(,\s*""\s*)*\]\s*'),
              regexp_replace(first_item[2:-2], '(?s)\\(.)', '\1', 'g'), 'Unknown') AS maker
    FROM versions UNPIVOT INCLUDE NULLS (text FOR role IN (developers, publishers))
), histories AS (
    SELECT version, appid, flatten(list([games, successes] ORDER BY role)) AS numbers
    FROM (SELECT *, count(*) OVER earlier AS games, count(nullif(success, 0)) OVER earlier AS successes
          FROM roles
          WINDOW earlier AS (PARTITION BY version, role, maker ORDER BY day NULLS LAST, appid
                             ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW))
    GROUP BY version, appid
)
SELECT appid, CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed' END AS change,
       now[1] AS developer_games, now[2] AS developer_successes, now[3] AS publisher_games, now[4]
           AS publisher_successes
FROM (SELECT appid, max(numbers) FILTER (version = 'old') AS was, max(numbers) FILTER (version = 'new') AS now
      FROM histories GROUP BY appid)
WHERE was IS DISTINCT FROM now
