SELECT l.id AS listing_id, l.latitude, l.longitude, d.neighborhood, b.borough
FROM keyed_listings l
LEFT JOIN first_details d ON d.id IS NOT DISTINCT FROM l.id
LEFT JOIN boroughs b ON b.neighborhood IS NOT DISTINCT FROM d.neighborhood
