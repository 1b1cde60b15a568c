SELECT l.row_no, l.id AS listing_id, l.name, l.host_name, l.room_type, l.latitude, l.longitude, l.price,
    d.row_no AS row_no_det, d.name AS name_det, d.property_type, d.description, d.neighbourhood_cleansed, d.city
FROM listing_rows l LEFT JOIN listings_details d ON d.id IS NOT DISTINCT FROM l.id
