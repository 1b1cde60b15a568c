SELECT city, neighborhood, year,
    (row_number() OVER (PARTITION BY city, neighborhood, year ORDER BY revenue DESC, listing_id))::INT AS place,
    listing_id, revenue
FROM (
    SELECT city, neighborhood, year(date)::INT AS year, listing_id, round(coalesce(sum(earned), 0), 2) AS revenue
    FROM home_nights GROUP BY 1, 2, 3, 4)
QUALIFY place <= 5
