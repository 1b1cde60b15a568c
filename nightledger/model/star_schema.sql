SELECT l."ListingID_BK", l.listing_name, l.property_type, l.room_type, l.host, p.neighborhood, p.city, p.borough,
    d.full_date, d.year, d.week, d.season, f.daily_price, f.default_price, f.occupied_flag
FROM traced_facts f
LEFT JOIN listing_dimension l ON l.listing_id_surrogate = f.listing_id
LEFT JOIN location_dimension p ON p.latitude = f.latitude AND p.longitude = f.longitude
JOIN date_dimension d ON d.date_id = f.date_id
