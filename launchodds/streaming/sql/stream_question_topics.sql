-- uses: question_topics
SELECT day, topic, count(*) AS questions, count(DISTINCT session_id) AS sessions
FROM question_topics
JOIN (SELECT DISTINCT question_id, session_id, asked_at::DATE AS day FROM questions) USING (question_id)
GROUP BY day, topic
