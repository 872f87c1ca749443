SELECT line_no, id, pred_log, exp(pred_log) AS precio_predicho_usd
FROM model_predictions JOIN champion_bundle USING (bundle_no) JOIN listing_archive ON line_no = subject
WHERE source = 'archive'
