-- uses: request_fields
WITH requests AS (
    SELECT DISTINCT * FROM score_requests
), stated(request_id, feature, value) AS (
    SELECT request_id, regexp_replace(field, '^(supported|full)_', ''), value FROM request_fields
    UNION ALL SELECT request_id, 'is_free', (value = 0)::INT FROM request_fields WHERE field = 'price'
    UNION ALL SELECT request_id, 'price_tier', len([edge FOR edge IN [0e0, 14.99, 49.99, 84.99] IF value > edge])
              FROM request_fields WHERE field = 'price'
    UNION ALL SELECT request_id, 'has_achievements', (value > 0)::INT FROM request_fields WHERE field = 'achievements'
    UNION ALL SELECT request_id, 'has_tags', (value > 0)::INT FROM request_fields WHERE field = 'tag_count'
    UNION ALL SELECT request_id, 'platform_count', (windows IS TRUE)::INT + (mac IS TRUE)::INT + (linux IS TRUE)::INT
              FROM requests
    UNION ALL SELECT request_id, 'genre_' || genre, list_contains(selected_genres, genre)::INT
              FROM requests, unnest(['action', 'adventure', 'casual', 'indie', 'rpg', 'simulation', 'strategy',
                  'sports',
                                     'racing']) AS choices(genre)
)
SELECT request_id, feature, coalesce(value, if(isnan(default_value), 0, default_value), 0) AS feature_value,
       value IS NULL AS defaulted
FROM (SELECT request_id, feature, default_value FROM requests, model_inputs) LEFT JOIN stated
       USING (request_id, feature)
