SELECT subject AS line_no, feature_values FROM model_inputs JOIN champion_bundle USING (bundle_no) WHERE source = 'archive'
