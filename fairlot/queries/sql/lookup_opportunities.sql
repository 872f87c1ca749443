SELECT *, kept.id IS NOT NULL AS found
FROM (SELECT DISTINCT id FROM scored_listings WHERE id <> '') LEFT JOIN opportunities kept USING (id)
