SELECT line_no, id, tipo_propiedad, barrio, sub_barrio, moneda, fecha_scrape,
       if(isfinite(COLUMNS('_usd|superficie_|ambientes|dormitorios|banos|cocheras|antiguedad')),
          COLUMNS('_usd|superficie_|ambientes|dormitorios|banos|cocheras|antiguedad'), NULL)
FROM listing_archive
