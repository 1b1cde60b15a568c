SELECT listing_id, previous + 1 AS gap_start, date - 1 AS gap_end, (date - previous - 1)::INT AS missing_days
FROM (SELECT listing_id, date, lag(date) OVER (PARTITION BY listing_id ORDER BY date) AS previous FROM first_nights)
WHERE date - previous > 1
