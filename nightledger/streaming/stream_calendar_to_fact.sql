SELECT u.update_id, u.date, u.daily_price, u.occupied_flag, l.price AS default_price, l.surrogate AS listing_id,
    l.latitude, l.longitude
FROM usable_updates u JOIN keyed_listings l ON l.id = u.listing_id
