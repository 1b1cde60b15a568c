SELECT city, check_in, count(*) AS offers, avg(total) AS mean_total, min(total) AS cheapest_total,
    first(listing_id ORDER BY total, listing_id) AS cheapest_listing_id
FROM (
    SELECT city, listing_id, date - night_no::INT AS check_in, round(sum(daily_price), 2) AS total
    FROM home_nights, range(7) AS stay(night_no) WHERE occupied_flag = 0 AND daily_price > 0
    GROUP BY 1, 2, 3 HAVING count(*) = 7)
GROUP BY city, check_in
