SELECT *, (COLUMNS('^(superficie_cubierta|ambientes|dormitorios|banos|antiguedad|expensas)(_usd)?$') IS NOT NULL)::INT AS "\1_informado"
FROM finite_archive
