SELECT room_type, isodow(date)::INT AS weekday, count(*) FILTER (daily_price < price) AS below_default,
    count(*) FILTER (daily_price = price) AS at_default, count(*) FILTER (daily_price > price) AS above_default,
    avg(daily_price / price) AS mean_ratio
FROM home_nights WHERE daily_price > 0 AND price > 0 GROUP BY 1, 2
