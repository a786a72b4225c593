WITH lines AS (
    SELECT run_id, file_name, [string_split(line, ',') FOR line IN regexp_split_to_array(body, '\r?\n') IF line <> '']
        AS lines
    FROM metric_files
    WHERE file_name LIKE '%.csv'
), cells AS (
    SELECT run_id, file_name, unnest(header) AS name, unnest(line) AS cell
    FROM (SELECT run_id, file_name, lines[1] AS header, unnest(lines[2:]) AS line FROM lines)
)
SELECT run_id, file_name, name, if(isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE), NULL)
       AS value FROM cells
