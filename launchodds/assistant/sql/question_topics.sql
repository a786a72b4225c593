-- uses: question_game_lookup
WITH keywords(topic, pattern) AS (
    VALUES ('genre', 'genre'),
           ('price', 'price|cost|free|paid|expensive|cheap|budget|premium'),
           ('developer', 'developer|publisher|studio|track record|experience'),
           ('platform', 'platform|windows|mac|linux'),
           ('year', 'year|release|trend|temporal|time|when'),
           ('overall', 'success rate|percent|how many|total|count'),
           ('model', 'model|accuracy|performance|roc|auc|f1|predict'),
           ('features', 'feature|important|shap|matter|driver|predictor'),
           ('language', 'language|localization|translate'),
           ('tags', ' tag | tags|category')
), raised AS (
    SELECT question_id, topic FROM questions JOIN keywords ON regexp_matches(lower(question), pattern)
    UNION SELECT question_id, 'game_lookup' FROM question_game_lookup
    UNION SELECT question_id, 'top_n' FROM question_filters WHERE top_n IS NOT NULL
    UNION SELECT question_id, 'genre' FROM question_filters WHERE genre_filters <> ''
)
SELECT question_id, coalesce(topic, 'overall') AS topic FROM question_filters LEFT JOIN raised USING (question_id)
