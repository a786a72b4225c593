-- uses: plain_values
SELECT appid, feature, coalesce(value, is_set, 0) AS feature_value
FROM (SELECT appid, feature FROM games, model_inputs)
LEFT JOIN plain_values USING (appid, feature)
LEFT JOIN (SELECT DISTINCT appid, flag AS feature, 1 AS is_set FROM named_entries) USING (appid, feature)
