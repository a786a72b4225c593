-- uses: labelled_games
SELECT column_name,
       count(*) - count(cell) AS null_count,
       100 * null_count / count(*) AS null_pct,
       count(DISTINCT cell) AS unique_values
FROM (SELECT COLUMNS(*)::VARCHAR FROM labelled_games) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
