-- uses: catalog_upsert
WITH quoted AS (
    SELECT appid, success, unnest(regexp_extract_all(genres, $$(?s:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")$$)) AS item
    FROM catalog_upsert
    WHERE regexp_full_match(regexp_replace(genres, $$(?s:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")$$, '""', 'g'),
                            '\s*\[\s*(""\s*(,\s*""\s*)*)?\]\s*')
)
SELECT genre, count(*) AS games, sum(success)::BIGINT AS successes, avg(success) AS success_rate
FROM (SELECT DISTINCT appid, success, regexp_replace(item[2:-2], '(?s)\\(.)', '\1', 'g') AS genre FROM quoted)
GROUP BY genre
HAVING count(*) >= 30
