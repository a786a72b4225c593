-- uses: catalog_scoring
SELECT band, count(appid) AS games, avg(probability) AS mean_probability, avg(success) AS success_rate,
       success_rate / 0.163 AS lift, median(eda_owners_midpoint) AS median_owners, avg(eda_peak_ccu) AS mean_peak_ccu
FROM unnest(['strong', 'above_average', 'slightly_above', 'below_base']) AS bands(band)
LEFT JOIN catalog_scoring USING (band)
LEFT JOIN feature_table USING (appid)
GROUP BY band
