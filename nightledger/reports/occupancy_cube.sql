SELECT grouping(season, room_type, property_type)::INT AS summed_over, season, room_type, property_type,
    count(*) AS nights, avg(occupied_flag) AS occupancy_rate, avg(daily_price) AS mean_price
FROM home_rows JOIN seasons ON month_no = month(date)
GROUP BY CUBE (season, room_type, property_type) HAVING count(*) > 0
