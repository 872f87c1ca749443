SELECT *, concat_ws('-', tipo_modelo, nullif(left(fecha_exportacion, 10), '')) AS modelo_version
FROM model_bundles ORDER BY bundle_no DESC LIMIT 1
