-- Everything that a bundle is applied to, with its features in that bundle's order.
WITH subjects AS (
    SELECT 'archive' AS source, line_no AS subject, unnest((SELECT list(bundle_no) FROM model_bundles)) AS bundle_no, * FROM flagged_archive
    UNION ALL BY NAME
    SELECT 'raw' AS source, line_no AS subject, (SELECT bundle_no FROM champion_bundle) AS bundle_no, * FROM curate_listings
    UNION ALL BY NAME
    SELECT DISTINCT 'request' AS source, request_id AS subject, (SELECT bundle_no FROM champion_bundle) AS bundle_no, *
    FROM valuation_requests ANTI JOIN reject_invalid_requests USING (request_id)
), named AS (
    SELECT source, subject, bundle_no, features, MAP {
        'superficie_cubierta': coalesce(superficie_cubierta, imputador.superficie_cubierta),
        'ambientes': coalesce(ambientes, imputador.ambientes),
        'dormitorios': coalesce(dormitorios, imputador.dormitorios),
        'banos': coalesce(banos, imputador.banos),
        'antiguedad': coalesce(antiguedad, imputador.antiguedad),
        'expensas_usd': coalesce(expensas_usd, imputador.expensas_usd),
        'superficie_cubierta_informado': coalesce(superficie_cubierta_informado, (superficie_cubierta IS NOT NULL)::INT),
        'ambientes_informado': coalesce(ambientes_informado, (ambientes IS NOT NULL)::INT),
        'dormitorios_informado': coalesce(dormitorios_informado, (dormitorios IS NOT NULL)::INT),
        'banos_informado': coalesce(banos_informado, (banos IS NOT NULL)::INT),
        'antiguedad_informado': coalesce(antiguedad_informado, (antiguedad IS NOT NULL)::INT),
        'expensas_informado': coalesce(expensas_informado, (expensas_usd IS NOT NULL)::INT),
        'barrio_ordinal': coalesce(list_position(barrio_orden, barrio), 0) - 1,
        'tipo_propiedad_ordinal': coalesce(list_position(tipo_propiedad_orden, tipo_propiedad), 0) - 1
    } AS value_of
    FROM subjects JOIN model_bundles USING (bundle_no)
)
SELECT source, subject, bundle_no, [value_of[name] FOR name IN features] AS feature_values FROM named
