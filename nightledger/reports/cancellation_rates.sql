SELECT city_name AS city, date_trunc('month', date)::DATE AS month, count(*) FILTER (flag IS NULL) AS taken_at_start,
    count(*) FILTER (flag = 1) AS booked_nights, count(*) FILTER (flag = 0) AS cancelled_nights,
    count(*) FILTER (flag = 0 AND lead_days < 7) AS cancelled_late,
    cancelled_nights / (taken_at_start + booked_nights) AS cancellation_rate,
    avg(lead_days) FILTER (flag = 1) AS mean_lead_days
FROM (
    (SELECT listing_id, date, u.occupied_flag AS flag, date - changed_at::DATE AS lead_days
    FROM usable_updates u LEFT JOIN first_nights n USING (listing_id, date)
    QUALIFY u.occupied_flag <> coalesce(
        lag(u.occupied_flag) OVER (PARTITION BY listing_id, date ORDER BY changed_at, update_id), n.occupied_flag, 0))
    UNION ALL
    SELECT listing_id, date, NULL, NULL FROM first_nights WHERE occupied_flag = 1)
LEFT JOIN first_details ON id = listing_id
GROUP BY 1, 2
