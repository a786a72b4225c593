-- uses: labelled_games, list_entries, release_days
WITH makers AS (
    SELECT appid, max(entry) FILTER (field = 'developers') AS developer, max(entry) FILTER (field = 'publishers')
        AS publisher
    FROM list_entries WHERE entry_no = 1 GROUP BY appid
)
SELECT appid, coalesce(developer, 'Unknown') AS developer, coalesce(publisher, 'Unknown') AS publisher, day, success
FROM labelled_games JOIN release_days USING (appid) LEFT JOIN makers USING (appid)
