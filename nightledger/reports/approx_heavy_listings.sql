SELECT month, listing_id, (sum(count(*)) OVER (PARTITION BY month))::BIGINT AS month_rows, count(*) AS rows_estimate
FROM (SELECT date_trunc('month', date)::DATE AS month, listing_id FROM calendar_rows)
WHERE month IS NOT NULL AND listing_id IS NOT NULL
GROUP BY month, listing_id QUALIFY 100 * rows_estimate >= month_rows
