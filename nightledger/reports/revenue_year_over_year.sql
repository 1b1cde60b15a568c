WITH monthly AS (
    SELECT city, year(date)::INT AS year, month(date)::INT AS month, coalesce(sum(earned), 0) AS revenue
    FROM home_nights GROUP BY 1, 2, 3)
SELECT m.*, sum(m.revenue) OVER (PARTITION BY m.city, m.year ORDER BY m.month) AS year_to_date,
    p.revenue AS previous_revenue, m.revenue / nullif(p.revenue, 0) AS ratio
FROM monthly m LEFT JOIN monthly p ON p.city IS NOT DISTINCT FROM m.city AND p.year = m.year - 1 AND p.month = m.month
