SELECT listing_id, min(date) AS first_night, max(date) AS last_night, count(*)::INT AS nights,
    coalesce(sum(earned), 0) AS revenue,
    (min(date) - lag(max(date)) OVER (PARTITION BY listing_id ORDER BY run) - 1)::INT AS days_since_previous
FROM (
    SELECT *, date - (row_number() OVER (PARTITION BY listing_id ORDER BY date))::INT AS run
    FROM home_nights WHERE occupied_flag = 1)
GROUP BY listing_id, run
