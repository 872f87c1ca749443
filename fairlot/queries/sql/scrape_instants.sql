WITH texts AS (
    SELECT line_no, regexp_replace(fecha_scrape, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS t FROM raw_listings
)
SELECT line_no,
       CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([T ][\d:.]+)?') THEN try_cast(t AS TIMESTAMP) AT TIME ZONE 'UTC'
            WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)') THEN try_cast(t AS TIMESTAMPTZ)
       END AS instant,
       (instant AT TIME ZONE 'UTC')::DATE AS scrape_date
FROM texts
