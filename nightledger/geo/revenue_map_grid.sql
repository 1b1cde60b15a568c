SELECT cells_per_degree,
    floor(latitude * cells_per_degree)::INT AS cell_y, floor(longitude * cells_per_degree)::INT AS cell_x,
    count(DISTINCT listing_id) AS listings, count(*) AS nights, avg(occupied_flag) AS occupancy_rate,
    coalesce(sum(earned), 0) AS revenue
FROM home_rows, (VALUES (10), (100), (1000)) AS zooms(cells_per_degree)
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY 1, 2, 3
