-- uses: named_entries
SELECT field, row_number() OVER (PARTITION BY field ORDER BY weight DESC, entry)::INT AS place, entry, flag, weight
FROM (SELECT field, entry, flag, sum(if(field = 'tags', votes, 1))::BIGINT AS weight FROM named_entries GROUP BY ALL)
QUALIFY place <= CASE field WHEN 'genres' THEN 15 WHEN 'categories' THEN 12 ELSE 20 END
