SELECT date_trunc('month', date)::DATE AS month, days_ahead, count(*) AS nights, count(state) AS known_nights,
    count(*) FILTER (state = 1) AS occupied_nights
FROM (
    SELECT listing_id, date, days_ahead,
        last(occupied_flag ORDER BY changed_at, update_id) FILTER (changed_at < (date - days_ahead)::TIMESTAMP) AS state
    FROM usable_updates, (VALUES (90), (60), (30), (14), (7), (0)) AS leads(days_ahead) GROUP BY 1, 2, 3)
GROUP BY 1, 2
