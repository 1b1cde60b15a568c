SELECT d.city_name AS city, date, count(*) AS nights, sum(occupied_flag)::BIGINT AS occupied_nights,
    coalesce(sum(daily_price) FILTER (occupied_flag = 1), 0) AS booked_value
FROM updated_nights n LEFT JOIN first_details d ON d.id = n.listing_id GROUP BY 1, 2
