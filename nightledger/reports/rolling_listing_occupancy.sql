SELECT listing_id, date, (count(*) OVER four_weeks)::INT AS nights_28, avg(occupied_flag) OVER one_week AS occupancy_7,
    avg(occupied_flag) OVER four_weeks AS occupancy_28, avg(daily_price) OVER four_weeks AS mean_price_28
FROM first_nights
WINDOW one_week AS (PARTITION BY listing_id ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
    four_weeks AS (PARTITION BY listing_id ORDER BY date RANGE INTERVAL 27 DAYS PRECEDING)
