WITH hosts AS (
    SELECT h.city, h.host_id, count(DISTINCT listing_id) AS owned, count(*) FILTER (occupied_flag = 1) AS occupied
    FROM homes h LEFT JOIN first_nights USING (listing_id) WHERE h.host_id IS NOT NULL GROUP BY 1, 2)
SELECT city, sum(owned)::BIGINT AS listings, count(*) AS hosts,
    coalesce(sum(owned) FILTER (owned > 1), 0) / sum(owned) AS multi_listing_share, sum(share * share) AS concentration,
    first(host_id ORDER BY occupied DESC, host_id) FILTER (share IS NOT NULL) AS top_host_id,
    max(share) AS top_host_share
FROM (SELECT *, occupied / nullif(sum(occupied) OVER (PARTITION BY city), 0) AS share FROM hosts) GROUP BY city
