WITH finished AS (
    SELECT *, [scores['fold0_rmse_log'], scores['fold1_rmse_log'], scores['fold2_rmse_log']] AS folds
    FROM run_maps WHERE lifecycle = 'active' AND parent_run_id IS NOT NULL AND list_count(folds) = 3
)
SELECT run_id, parent_run_id, settings['rounds'] AS rounds, settings['depth'] AS depth, settings['learning_rate'] AS learning_rate,
       list_avg(folds) AS cv_rmse_log, list_stddev_pop(folds) AS cv_rmse_log_std,
       rank() OVER (PARTITION BY parent_run_id ORDER BY round(cv_rmse_log, 10)) AS rank_no
FROM finished
