SELECT run_id, settings['model_name'] AS model_name, row_number() OVER in_turn AS version_no,
       lag(run_id) OVER in_turn AS previous_run_id, lead(run_id) OVER in_turn IS NULL AS latest
FROM run_maps WHERE model_name <> '' WINDOW in_turn AS (PARTITION BY model_name ORDER BY started_at, run_id)
