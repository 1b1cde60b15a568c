SELECT p.borough, year(date)::INT AS year, month(date)::INT AS month, count(*) AS nights,
    sum(occupied_flag)::BIGINT AS occupied_nights, avg(occupied_flag) AS occupancy_rate,
    coalesce(sum(earned), 0) AS revenue
FROM home_rows LEFT JOIN location_dimension p USING (latitude, longitude) WHERE date IS NOT NULL GROUP BY 1, 2, 3
