SELECT * FROM grouped_errors WHERE dimension IS NOT NULL
