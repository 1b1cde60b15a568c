SELECT source, reason, count(*) AS rejected_rows, count(DISTINCT id) AS listings, min(row_no) AS first_row_no
FROM (
    SELECT 'listings' AS source, row_no, id,
        CASE WHEN id IS NULL THEN 'missing_id' WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_coordinates'
            ELSE 'repeated_id' END AS reason
    FROM listing_rows ANTI JOIN kept_listings USING (row_no)
    UNION ALL
    SELECT 'calendar', c.row_no, c.listing_id,
        CASE WHEN l.id IS NULL THEN 'unknown_listing' WHEN bad_date THEN 'malformed_date'
            WHEN bad_price THEN 'malformed_price' END
    FROM calendar_rows c LEFT JOIN kept_listings l ON l.id = c.listing_id)
WHERE reason IS NOT NULL GROUP BY source, reason
