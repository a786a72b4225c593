SELECT appid,
       if(regexp_full_match(release_date, '\d{4}-\d\d-\d\d') AND release_date >= '0001',
          try_cast(release_date AS DATE), NULL) AS day
FROM games
