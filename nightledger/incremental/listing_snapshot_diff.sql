SELECT n.id AS listing_id,
    CASE WHEN o.id IS NULL THEN 'added' WHEN n.delisted THEN 'removed' ELSE 'changed' END AS change_type,
    CASE WHEN change_type = 'changed' THEN concat_ws(',',
        CASE WHEN o.host_id IS DISTINCT FROM n.host_id THEN 'host_id' END,
        CASE WHEN o.host_name IS DISTINCT FROM n.host_name THEN 'host_name' END,
        CASE WHEN o.latitude IS DISTINCT FROM n.latitude THEN 'latitude' END,
        CASE WHEN o.longitude IS DISTINCT FROM n.longitude THEN 'longitude' END,
        CASE WHEN o.minimum_nights IS DISTINCT FROM n.minimum_nights THEN 'minimum_nights' END,
        CASE WHEN o.name IS DISTINCT FROM n.name THEN 'name' END,
        CASE WHEN o.price IS DISTINCT FROM n.price THEN 'price' END,
        CASE WHEN o.room_type IS DISTINCT FROM n.room_type THEN 'room_type' END) END AS changed_columns,
    o.price AS old_price, CASE WHEN NOT n.delisted THEN n.price END AS new_price
FROM last_edits n LEFT JOIN keyed_listings o ON o.id = n.id
WHERE NOT (o.id IS NULL AND n.delisted) AND changed_columns IS DISTINCT FROM ''
