SELECT c.row_no, c.listing_id AS source_listing_id, l.surrogate AS listing_id, l.price AS default_price, l.latitude,
    l.longitude, l.id IS NOT NULL AS repaired
FROM calendar c ANTI JOIN listings known ON known.id = c.listing_id LEFT JOIN late_listings l ON l.id = c.listing_id
WHERE c.listing_id IS NOT NULL
