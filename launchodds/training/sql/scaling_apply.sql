-- uses: scaling_fit
SELECT appid, feature, (least(if(logged, ln(1 + greatest(value, 0)), value), cap) - center) / scale AS scaled_value
FROM model_values JOIN scaling_fit USING (feature)
WHERE appid IN (SELECT appid FROM feature_table WHERE release_year >= 2022)
