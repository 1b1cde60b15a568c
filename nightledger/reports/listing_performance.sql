SELECT listing_id, count(date) AS nights, count(*) FILTER (occupied_flag = 1) AS occupied_nights,
    coalesce(sum(earned), 0) AS revenue, avg(earned) AS average_rate, avg(occupied_flag) AS occupancy_rate,
    coalesce(sum(earned), 0) / nullif(count(date), 0) AS revenue_per_night
FROM homes LEFT JOIN home_nights USING (listing_id) GROUP BY listing_id
