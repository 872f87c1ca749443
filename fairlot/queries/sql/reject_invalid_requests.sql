WITH faults AS (
    SELECT DISTINCT request_id, received_at, COLUMNS('tipo_propiedad|barrio') IS NULL, COLUMNS('_informado$') NOT IN (0, 1),
           COLUMNS('^(superficie_cubierta|ambientes|dormitorios|banos|antiguedad|expensas_usd)$') < 0
           OR NOT isfinite(COLUMNS('^(superficie_cubierta|ambientes|dormitorios|banos|antiguedad|expensas_usd)$'))
    FROM valuation_requests
)
SELECT request_id, received_at, list(field ORDER BY field) AS bad_fields
FROM (UNPIVOT faults ON COLUMNS(* EXCLUDE (request_id, received_at)) INTO NAME field VALUE faulty)
WHERE faulty GROUP BY ALL
