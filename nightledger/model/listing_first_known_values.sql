SELECT id AS listing_id, arg_min(name, row_no) AS name, arg_min(host_name, row_no) AS host_name,
    arg_min(room_type, row_no) AS room_type, arg_min(latitude, row_no) AS latitude,
    arg_min(longitude, row_no) AS longitude, arg_min(price, row_no) AS price, count(*) AS source_rows
FROM listing_rows WHERE id IS NOT NULL GROUP BY id
