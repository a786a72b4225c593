-- uses: top_vocabularies
SELECT DISTINCT appid, flag, field
FROM list_entries
JOIN (SELECT field, flag, arg_max(entry, place) AS entry FROM top_vocabularies GROUP BY ALL) USING (field, entry)
