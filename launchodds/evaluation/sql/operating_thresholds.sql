-- uses: logged_scores
WITH others AS (
    SELECT folds.model, folds.fold, score, sum(success) AS positives, sum(1 - success) AS negatives
    FROM (SELECT DISTINCT model, fold FROM logged_scores) folds
    JOIN logged_scores ON logged_scores.model = folds.model AND logged_scores.fold <> folds.fold
    GROUP BY ALL
), counted AS (
    SELECT model, fold, score, sum(positives) OVER downwards AS tp, sum(negatives) OVER downwards AS fp,
           sum(positives) OVER (PARTITION BY model, fold) - tp AS fn
    FROM others
    WINDOW downwards AS (PARTITION BY model, fold ORDER BY score DESC)
), chosen AS (
    SELECT model, goal, fold,
           first(score ORDER BY (1 + w) * tp / ((1 + w) * tp + w * fn + fp) DESC, score DESC) AS threshold
    FROM counted, (VALUES ('precision', 0.25::DOUBLE), ('balanced', 1), ('recall', 4)) goals(goal, w)
    WHERE tp + fn > 0
    GROUP BY ALL
), tried AS (
    SELECT model, goal, fold, threshold,
           count(*) FILTER (score >= threshold AND success = 1) AS tp,
           count(*) FILTER (score >= threshold AND success = 0) AS fp,
           count(*) FILTER (score < threshold AND success = 0) AS tn,
           count(*) FILTER (score < threshold AND success = 1) AS fn
    FROM chosen JOIN logged_scores USING (model, fold)
    GROUP BY ALL
)
SELECT *, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall FROM tried
