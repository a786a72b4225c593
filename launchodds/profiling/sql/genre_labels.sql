-- uses: top_vocabularies
SELECT DISTINCT flag,
       array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(flag[7:], '_')], ' ') AS label
FROM top_vocabularies
WHERE field = 'genres'
