SELECT changed_at::DATE AS day, sum(copies)::BIGINT AS deliveries, count(*) AS updates,
    count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late,
    count(*) FILTER (h.listing_id IS NULL) AS unknown_listing,
    count(*) FILTER (u.bad_date) AS bad_date, count(*) FILTER (u.bad_price) AS bad_price
FROM night_updates u
JOIN (SELECT update_id, count(*) AS copies FROM calendar_updates GROUP BY 1) USING (update_id)
LEFT JOIN homes h ON h.listing_id = u.listing_id
GROUP BY 1
