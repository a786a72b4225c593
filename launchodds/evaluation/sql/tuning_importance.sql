-- uses: tuning_documents
WITH settings AS (
    SELECT unnest(['n_estimators', 'max_depth', 'learning_rate', 'subsample', 'colsample_bytree', 'min_child_weight',
                   'reg_alpha', 'reg_lambda', 'gamma']) AS setting
), stated AS (
    SELECT setting, document -> '$.best_roc_auc' AS score, document -> ('$.best_params.' || setting) AS value
    FROM tuning_documents, settings
), grouped AS (
    SELECT setting, score::DOUBLE AS score,
           5 * (rank() OVER (PARTITION BY setting ORDER BY value::DOUBLE) - 1) // count(*) OVER (PARTITION BY setting)
               AS fifth
    FROM stated
    WHERE json_type(score) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(value) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
), shares AS (
    SELECT setting, count(score) AS runs,
           if(min(score) < max(score), var_pop(group_mean) / var_pop(score), 0) AS variance_share
    FROM settings
    LEFT JOIN (SELECT *, avg(score) OVER (PARTITION BY setting, fifth) AS group_mean FROM grouped) USING (setting)
    GROUP BY setting
), rated AS (
    SELECT *, if(sum(variance_share) OVER () >= 1e-9, variance_share / sum(variance_share) OVER (), 0) AS importance
    FROM shares
)
SELECT *, row_number() OVER (ORDER BY round(importance, 9) DESC, setting)::INT AS place FROM rated
