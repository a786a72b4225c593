-- uses: request_fields
WITH limits(field, lowest, highest) AS (
    VALUES ('price', 0, 100), ('release_year', 2010, 2026), ('required_age', 0, 21), ('achievements', 0, 500),
           ('dlc_count', 0, 20), ('description_length', 0, 5000), ('supported_language_count', 1, 30),
           ('full_audio_language_count', 0, 20), ('genre_count', 1, 10), ('category_count', 1, 15),
           ('tag_count', 0, 50), ('developer_game_count', 0, 100), ('developer_historical_success', 0, 1),
           ('publisher_historical_success', 0, 1)
)
SELECT request_id, field, if(value < lowest, 'too_low', 'too_high') AS problem
FROM request_fields JOIN limits USING (field)
WHERE value NOT BETWEEN lowest AND highest
UNION
SELECT request_id, 'selected_genres', 'unknown_choice'
FROM (SELECT request_id, unnest(selected_genres) AS genre FROM score_requests)
WHERE genre IS NULL
   OR genre NOT IN ('action', 'adventure', 'casual', 'indie', 'rpg', 'simulation', 'strategy', 'sports', 'racing')
