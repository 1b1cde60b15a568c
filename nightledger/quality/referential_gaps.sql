SELECT id AS listing_id, count(*) FILTER (origin = 'calendar') AS calendar_rows,
    count(*) FILTER (origin = 'listings') AS listing_rows, count(*) FILTER (origin = 'details') AS detail_rows,
    bool_or(origin = 'calendar') AND NOT bool_or(origin = 'listings') AS blocks_load
FROM (
    SELECT listing_id AS id, 'calendar' AS origin FROM calendar
    UNION ALL SELECT id, 'listings' FROM listings
    UNION ALL SELECT id, 'details' FROM listings_details)
WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT origin) < 3
