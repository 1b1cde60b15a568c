WITH weeks AS (
    SELECT city, date_trunc('week', date)::DATE AS week_start, isoyear(date)::INT AS iso_year,
        weekofyear(date)::INT AS week, count(*) AS nights, count(DISTINCT listing_id) AS listings,
        avg(occupied_flag) AS occupancy_rate
    FROM home_nights GROUP BY 1, 2, 3, 4)
SELECT w.*, p.occupancy_rate AS previous_rate
FROM weeks w LEFT JOIN weeks p ON p.city IS NOT DISTINCT FROM w.city AND p.week_start = w.week_start - 7
