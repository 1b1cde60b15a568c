SELECT *, month IN (
    SELECT date_trunc('month', date)::DATE FROM usable_updates
    WHERE received_at >= (SELECT date_trunc('month', max(received_at)) FROM usable_updates)) AS rewritten
FROM (
    SELECT listing_id, date_trunc('month', date)::DATE AS month, count(*) AS nights,
        sum(occupied_flag)::BIGINT AS occupied_nights
    FROM current_nights GROUP BY 1, 2)
