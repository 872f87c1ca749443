SELECT * EXCLUDE (dimension, category, rooms) FROM grouped_errors WHERE dimension IS NULL
