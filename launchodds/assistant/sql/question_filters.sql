-- uses: top_vocabularies
WITH keywords(pattern, flag) AS (
    SELECT word, 'genre_' || replace(word, ' ', '_')
    FROM unnest(['action', 'adventure', 'casual', 'indie', 'rpg', 'simulation', 'strategy', 'sports', 'racing',
        'horror',
                 'early access', 'free to play', 'free_to_play', 'massively multiplayer']) AS words(word)
    UNION ALL VALUES ('freetoplay', 'genre_free_to_play'), ('mmo', 'genre_massively_multiplayer')
)
SELECT question_id,
       CASE WHEN NOT regexp_matches(text, 'top|best|most successful|highest|leading|suggest|recommend|any games|show me'
                                              || '|list|find me|give me') THEN NULL
            WHEN regexp_matches(text, 'top\s+\d') THEN least(regexp_extract(text, 'top\s+(\d+)', 1)::DOUBLE, 2147483647)
            WHEN regexp_matches(text, '\d\s+(games|titles)')
                THEN least(regexp_extract(text, '(\d+)\s+(games|titles)', 1)::DOUBLE, 20)
            ELSE 5 END::INT AS top_n,
       try_cast(regexp_extract(text, '\b(19[89]\d|20[0-3]\d)\b') AS INT) AS year_filter,
       (SELECT coalesce(string_agg(DISTINCT flag, ',' ORDER BY flag), '')
        FROM keywords JOIN top_vocabularies USING (flag) WHERE contains(text, pattern)) AS genre_filters,
       CASE WHEN contains(text, 'free') AND contains(text, 'to play') THEN true
            WHEN regexp_matches(text, ' free |free game|f2p|free-to-play') THEN true
            WHEN regexp_matches(text, 'paid|premium games') THEN false END AS free_filter
FROM (SELECT DISTINCT question_id, lower(coalesce(question, '')) AS text FROM questions)
