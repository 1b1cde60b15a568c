SELECT table_name, built_rows, CASE WHEN first_failure IS NULL THEN built_rows ELSE previous_rows END AS published_rows,
    first_failure IS NULL AS replaced, first_failure
FROM (VALUES
    ('dim_listing', (SELECT count(*) FROM listing_dimension), (SELECT count(*) FROM kept_listings)),
    ('dim_location', (SELECT count(*) FROM location_dimension),
        (SELECT count(*) FROM (SELECT DISTINCT latitude, longitude FROM kept_listings))),
    ('dim_date', (SELECT count(*) FROM date_dimension), (SELECT count(DISTINCT date_id) FROM kept_facts)),
    ('fact_daily_revenue', (SELECT count(*) FROM traced_facts), (SELECT count(*) FROM kept_facts))
) AS sizes(table_name, built_rows, previous_rows),
(SELECT arg_min(check_name, check_no) AS first_failure FROM check_results WHERE NOT passed)
