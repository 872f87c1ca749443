SELECT market, count(*) AS n_entries, min(fecha) AS first_date, max(fecha) AS last_date,
       count(*) FILTER (repeated) AS n_repeated
FROM import_fx_series GROUP BY ALL
