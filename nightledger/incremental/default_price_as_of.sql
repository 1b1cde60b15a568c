SELECT c.row_no, c.listing_id, c.date, c.daily_price,
    CASE WHEN e.update_id IS NULL THEN h.price ELSE e.price END AS default_price, e.update_id
FROM (SELECT * FROM calendar_rows WHERE listing_id IS NOT NULL AND date IS NOT NULL) c
ASOF LEFT JOIN (
    SELECT * FROM listing_edits QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY update_id DESC) = 1
) e ON e.id = c.listing_id AND c.date::TIMESTAMP >= e.changed_at
LEFT JOIN homes h ON h.listing_id = c.listing_id
