SELECT city, neighborhood, room_type, count(*) AS priced_nights,
    avg(daily_price) FILTER (season = 'Winter') AS winter, avg(daily_price) FILTER (season = 'Spring') AS spring,
    avg(daily_price) FILTER (season = 'Summer') AS summer, avg(daily_price) FILTER (season = 'Fall') AS fall
FROM home_nights JOIN seasons ON month_no = month(date) WHERE daily_price IS NOT NULL GROUP BY 1, 2, 3
