SELECT update_id, listing_id, date, changed_at, CASE WHEN occupied_flag = 1 THEN 'booked' ELSE 'cancelled' END AS event,
    (date - changed_at::DATE)::INT AS lead_days
FROM usable_updates
QUALIFY occupied_flag <> lag(occupied_flag, 1, 0) OVER (PARTITION BY listing_id, date ORDER BY changed_at, update_id)
