-- uses: logged_scores
WITH points AS (
    SELECT DISTINCT model, fold, dense_rank() OVER falling AS point_no, score AS threshold,
           sum(success) OVER falling::BIGINT AS true_positives,
           sum(1 - success) OVER falling::BIGINT AS false_positives,
           true_positives / sum(success) OVER curve AS tpr,
           false_positives / sum(1 - success) OVER curve AS fpr
    FROM logged_scores
    WINDOW curve AS (PARTITION BY model, fold), falling AS (PARTITION BY model, fold ORDER BY score DESC)
    QUALIFY min(success) OVER curve < max(success) OVER curve
)
SELECT * FROM points
UNION ALL SELECT model, fold, 0, NULL, 0, 0, 0, 0 FROM points WHERE point_no = 1
