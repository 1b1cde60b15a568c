SELECT (3 - grouping(city) - grouping(borough) - grouping(neighborhood))::INT AS level, city, borough, neighborhood,
    count(DISTINCT listing_id) AS listings, count(*) AS nights, coalesce(sum(earned), 0) AS revenue
FROM home_rows GROUP BY ROLLUP (city, borough, neighborhood) HAVING count(*) > 0
