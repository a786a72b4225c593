-- uses: question_filters
WITH asked AS (
    SELECT DISTINCT question_id, question,
           regexp_extract(question,
               $$(?i)(?:about|for|of|like|play|liked|played|enjoyed)\s+([A-Za-z0-9'\-:!?\s]{3,60})$$, 1)
               AS tail,
           regexp_extract_all(regexp_replace(tail, '[?!]*\s*$', ''), '\S+') AS words,
           regexp_matches(lower(question), '^\s*(what|which|how|why|when|where|does|show|(do|is|are|can) \s*\S)')
               AS is_sentence,
           [{strategy: 'quoted', text: text}
            FOR text IN regexp_extract_all(question, '"([^"]+)"', 1) || regexp_extract_all(question, $$'([^']+)'$$, 1)]
               || [{strategy: 'keyword', text: array_to_string(words[:n], ' ')} FOR n IN range(8, 1, -1)
                   IF n <= len(words)]
               || [{strategy: 'whole', text: if(is_sentence, '', regexp_replace(question, '[?!.,]', '', 'g'))}] AS tries
    FROM questions JOIN question_filters USING (question_id)
    WHERE top_n IS NULL
), candidates AS (
    SELECT question_id, number, attempt.strategy, lower(regexp_replace(attempt.text, '^\s+|\s+$', '', 'g')) AS text
    FROM (SELECT question_id, unnest(tries) AS attempt, generate_subscripts(tries, 1) AS number FROM asked)
)
SELECT question_id, strategy, appid, name
FROM candidates
JOIN (SELECT appid, name, lower(name) AS title FROM games)
    ON (length(text) >= 3 AND title = text) OR (length(text) >= 4 AND contains(title, text))
QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY number, length(name), appid) = 1
