SELECT appid,
       if(regexp_full_match(owners, '\d+( - \d+)?'), list_avg(try_cast(string_split(owners, ' - ') AS DOUBLE[])), 0)
           AS eda_owners_midpoint,
       ln(1 + eda_owners_midpoint) AS eda_log_owners,
       coalesce(peak_ccu, 0) AS eda_peak_ccu,
       ln(if(eda_peak_ccu >= 0, 1 + eda_peak_ccu, NULL)) AS eda_log_peak_ccu,
       coalesce(average_playtime_forever, 0) AS eda_avg_playtime,
       coalesce(median_playtime_forever, 0) AS eda_median_playtime,
       coalesce(metacritic_score, 0) AS eda_metacritic_score,
       (eda_metacritic_score > 0)::INT AS eda_has_metacritic,
       coalesce(dlc_count, 0) AS eda_dlc_count
FROM (SELECT *, replace(estimated_owners, ',', '') AS owners FROM games)
