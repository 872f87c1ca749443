SELECT subject AS request_id, pred_log AS log_precio_usd, exp(pred_log) AS precio_usd
FROM model_predictions WHERE source = 'request'
