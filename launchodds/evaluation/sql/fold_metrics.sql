-- uses: logged_scores
WITH counted AS (
    SELECT model, fold, count(*) AS games, sum(success) AS p, sum(success * mid_rank) AS rank_sum,
           count(*) FILTER (score >= 0.5 AND success = 1) AS tp,
           count(*) FILTER (score >= 0.5 AND success = 0) AS fp,
           count(*) FILTER (score < 0.5 AND success = 1) AS fn
    FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
          FROM logged_scores WINDOW rising AS (PARTITION BY model, fold ORDER BY score))
    GROUP BY model, fold
)
SELECT model, fold, games,
       (rank_sum - p * (p + 1) / 2) / nullif(p * (games - p), 0) AS roc_auc,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall,
       (games - fp - fn) / games AS accuracy
FROM counted
