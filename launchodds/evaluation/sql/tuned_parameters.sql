-- uses: metric_cells, tuning_documents
WITH tuned AS (
    SELECT run_id,
           (document ->> '$.best_params.n_estimators')::INT AS trees,
           (document ->> '$.best_params.max_depth')::INT AS depth,
           (document ->> '$.best_params.learning_rate')::DOUBLE AS rate,
           (document ->> '$.best_roc_auc')::DOUBLE AS best_roc_auc
    FROM tuning_documents
    WHERE trees + depth + rate IS NOT NULL
), untuned AS (
    SELECT run_id, avg(value) AS baseline_roc_auc
    FROM metric_cells WHERE file_name = 'boosting.csv' AND name = 'depthwise_roc_auc' GROUP BY run_id
)
SELECT run_id, if(trees IS NULL, 'default', 'tuned') AS source, coalesce(trees, 300) AS n_estimators,
       coalesce(depth, 6) AS max_depth, coalesce(rate, 0.1) AS learning_rate, best_roc_auc, baseline_roc_auc,
       best_roc_auc - baseline_roc_auc AS improvement, 100 * improvement / nullif(baseline_roc_auc, 0)
           AS improvement_pct
FROM (SELECT DISTINCT run_id FROM metric_files) LEFT JOIN tuned USING (run_id) LEFT JOIN untuned USING (run_id)
