SELECT run_id, experiment, settings['metodo_tuning'] AS metodo, scores['default_val_rmse_log'] AS default_val,
       scores['tunedo_val_rmse_log'] AS tuned_val, scores['tunedo_test_rmse_log'] AS tuned_test,
       100 * (1 - tuned_val / nullif(default_val, 0)) AS improvement_pct, tuned_val < default_val AS tuned_wins,
       (SELECT count(*) FROM rank_tuning_trials t WHERE t.parent_run_id = own.run_id) AS n_trials,
       (SELECT min(cv_rmse_log) FROM rank_tuning_trials t WHERE t.parent_run_id = own.run_id) AS best_cv_rmse_log
FROM run_maps own WHERE lifecycle = 'active' AND metodo IS NOT NULL
