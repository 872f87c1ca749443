WITH recent AS (
    SELECT run_id, experiment, coalesce(settings['tipo_modelo'], '') AS tipo_modelo, scores['boosted_test_rmse_log'] AS valor
    FROM run_maps WHERE lifecycle = 'active'
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY started_at DESC, run_id) <= 100
)
SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY valor, run_id) AS rank_no, rank_no = 1 AS champion
FROM recent WHERE valor IS NOT NULL
