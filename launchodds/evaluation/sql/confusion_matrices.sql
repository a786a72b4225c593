-- uses: logged_scores
SELECT m.model, rule, actual, predicted,
       (SELECT count(*) FROM logged_scores s
        WHERE s.model = m.model AND s.success = actual AND (s.score >= threshold)::INT = predicted) AS games
FROM (VALUES ('a'), ('b'), ('c')) AS m(model),
     (VALUES ('default', 0.5e0), ('base_rate', 0.163e0)) AS rules(rule, threshold),
     (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(actual, predicted)
