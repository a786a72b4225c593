-- uses: fold_metrics
WITH means AS (
    SELECT model, metric, count(value)::INT AS folds, avg(value) AS mean_value, stddev_samp(value) AS std_value
    FROM fold_metrics UNPIVOT INCLUDE NULLS (value FOR metric IN (roc_auc, f1, "precision", recall, accuracy))
    GROUP BY model, metric
)
SELECT m.*, m.mean_value - a.mean_value AS delta, 100 * delta / nullif(a.mean_value, 0) AS delta_pct,
       coalesce(round(m.mean_value, 9) = max(round(m.mean_value, 9)) OVER (PARTITION BY m.metric), false) AS is_best
FROM means m LEFT JOIN means a ON a.model = 'a' AND a.metric = m.metric
