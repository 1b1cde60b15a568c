SELECT row_no, listing_id, daily_price, median_price,
    CASE WHEN daily_price <= 0 THEN 'not_positive' WHEN daily_price > 4 * median_price THEN 'high'
        WHEN daily_price < median_price / 4 THEN 'low' END AS reason
FROM calendar_rows
JOIN (SELECT listing_id, median(daily_price) FILTER (daily_price > 0) AS median_price FROM calendar_rows GROUP BY 1)
    USING (listing_id)
WHERE reason IS NOT NULL
