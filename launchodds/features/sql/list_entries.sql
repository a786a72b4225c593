WITH found AS (
    SELECT appid, field,
           regexp_extract_all(text, $$(?s:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")(?:\s*:\s*-?\d+)?$$) AS items,
           regexp_replace(text, $$(?s:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")$$, '""', 'g') AS skeleton
    FROM (SELECT appid, developers, publishers, genres, categories, supported_languages, full_audio_languages, tags
          FROM games) UNPIVOT (text FOR field IN (COLUMNS(* EXCLUDE appid)))
    WHERE if(field = 'tags',
             regexp_full_match(skeleton, '\s*\{\s*(""\s*:\s*-?\d+\s*(,\s*""\s*:\s*-?\d+\s*)*)?\}\s*'),
             regexp_full_match(skeleton, '\s*\[\s*(""\s*(,\s*""\s*)*)?\]\s*'))
)
SELECT appid, field, entry_no::INT AS entry_no,
       regexp_replace(regexp_extract(item, $$(?s)^.(.*)['"]$$, 1), '(?s)\\(.)', '\1', 'g') AS entry,
       try_cast(regexp_extract(item, '-?\d+$') AS BIGINT) AS votes
FROM (SELECT appid, field, unnest(items) AS item, generate_subscripts(items, 1) AS entry_no FROM found)
