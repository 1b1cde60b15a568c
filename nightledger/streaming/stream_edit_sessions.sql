WITH pauses AS (
    SELECT *,
        changed_at > lag(changed_at) OVER (PARTITION BY listing_id ORDER BY changed_at) + INTERVAL 30 MINUTE AS opens
    FROM night_updates WHERE listing_id IS NOT NULL)
SELECT listing_id, min(changed_at) AS started_at, max(changed_at) AS ended_at, count(*) AS updates,
    sum(occupied_flag)::BIGINT AS occupied_updates
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY listing_id ORDER BY changed_at) AS session_no FROM pauses)
GROUP BY listing_id, session_no
