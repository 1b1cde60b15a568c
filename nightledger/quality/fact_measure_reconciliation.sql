SELECT c.month, c.row_count AS calendar_rows, f.row_count AS fact_rows, c.occupied AS calendar_occupied,
    f.occupied AS fact_occupied, c.prices AS calendar_prices, f.prices AS fact_prices,
    c.row_count = f.row_count AND c.occupied = f.occupied AND abs(c.prices - f.prices) <= 0.005 AS agrees
FROM (
    SELECT date_trunc('month', date)::DATE, count(*), sum(occupied_flag)::BIGINT, coalesce(sum(daily_price), 0)
    FROM calendar_rows GROUP BY 1
) AS c(month, row_count, occupied, prices)
JOIN (
    SELECT date_trunc('month', full_date)::DATE, count(*), sum(occupied_flag)::BIGINT, coalesce(sum(daily_price), 0)
    FROM traced_facts JOIN date_dimension USING (date_id) GROUP BY 1
) AS f(month, row_count, occupied, prices) ON f.month IS NOT DISTINCT FROM c.month
