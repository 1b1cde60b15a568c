SELECT source, listing_id, key_text, count(*) AS copies, count(DISTINCT version) AS versions,
    min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM (
    SELECT 'calendar', listing_id, date, row_no, dense_rank() OVER (ORDER BY available, price) FROM calendar
    UNION ALL
    SELECT 'listings', id, NULL, row_no,
        dense_rank() OVER (ORDER BY name, host_id, host_name, room_type, latitude, longitude, price, minimum_nights)
    FROM listing_rows
    UNION ALL
    SELECT 'listings_details', id, NULL, row_no,
        dense_rank() OVER (
            ORDER BY name, property_type, description, neighbourhood_cleansed, city, accommodates, bedrooms)
    FROM listings_details
    UNION ALL
    SELECT 'neighbourhoods', NULL, neighborhood, row_no, dense_rank() OVER (ORDER BY neighbourhood, neighbourhood_group)
    FROM lookup_rows
) AS keyed(source, listing_id, key_text, row_no, version)
GROUP BY source, listing_id, key_text HAVING count(*) > 1
