WITH states AS (
    SELECT id, name, room_type, host_name, delisted FROM last_edits
    UNION ALL
    SELECT id, name, room_type, host_name, false FROM keyed_listings ANTI JOIN last_edits USING (id))
SELECT k.surrogate AS listing_id_surrogate, s.id AS "ListingID_BK", s.name AS listing_name, d.property_type,
    s.room_type, s.host_name AS host, d.description, s.delisted
FROM states s
JOIN (SELECT id, surrogate FROM keyed_listings UNION ALL SELECT id, surrogate FROM late_listings) k
    ON k.id IS NOT DISTINCT FROM s.id
LEFT JOIN first_details d ON d.id IS NOT DISTINCT FROM s.id
