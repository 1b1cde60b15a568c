SELECT e.update_id AS listing_update_id, u.update_id AS calendar_update_id, e.id AS listing_id,
    e.price AS default_price, u.daily_price
FROM listing_edits e
LEFT JOIN night_updates u
    ON u.listing_id = e.id AND u.changed_at >= e.changed_at AND u.changed_at < e.changed_at + INTERVAL 24 HOUR
WHERE e.id IS NOT NULL
