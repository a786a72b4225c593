-- uses: plain_values
SELECT feature AS dimension, value::INT AS level, count(*) AS games, sum(success)::BIGINT AS successes,
       avg(success) AS success_rate
FROM plain_values
WHERE feature IN ('price_tier', 'platform_count', 'is_free')
GROUP BY ALL
