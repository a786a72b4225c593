-- uses: request_scoring
SELECT day, band, count(*) AS requests, count(preset) AS from_preset, avg(probability) AS mean_probability
FROM request_scoring JOIN (SELECT DISTINCT request_id, submitted_at::DATE AS day FROM score_requests) USING (request_id)
GROUP BY day, band
