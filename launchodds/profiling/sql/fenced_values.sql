-- uses: plain_values
SELECT *
FROM plain_values
JOIN (SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
             q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
      FROM plain_values
      WHERE feature IN ('price', 'achievements', 'language_count', 'description_length', 'developer_game_count')
      GROUP BY feature) USING (feature)
