SELECT room_type, year(date)::INT AS year, quarter(date)::INT AS quarter, count(*) AS priced_rows,
    quantile_cont(daily_price, 0.25) AS p25, quantile_cont(daily_price, 0.5) AS p50,
    quantile_cont(daily_price, 0.75) AS p75, quantile_cont(daily_price, 0.95) AS p95
FROM home_rows WHERE date IS NOT NULL AND daily_price IS NOT NULL GROUP BY 1, 2, 3
