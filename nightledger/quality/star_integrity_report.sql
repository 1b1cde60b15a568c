SELECT * FROM (VALUES
    ('dim_listing', 'keys_are_1_to_n', (
        SELECT count(*) + coalesce(max(listing_id_surrogate), 0) - 2 * count(DISTINCT listing_id_surrogate)
        FROM listing_dimension)),
    ('dim_listing', 'business_key_is_unique', (
        SELECT count(*) - count(DISTINCT ["ListingID_BK"]) FROM listing_dimension)),
    ('dim_location', 'coordinates_are_unique', (
        SELECT count(*) - count(DISTINCT [latitude, longitude]) FROM location_dimension)),
    ('dim_date', 'keys_are_1_to_n', (
        SELECT count(*) + coalesce(max(date_id), 0) - 2 * count(DISTINCT date_id) FROM date_dimension)),
    ('dim_date', 'date_is_unique', (SELECT count(*) - count(DISTINCT [full_date]) FROM date_dimension)),
    ('fact_daily_revenue', 'listing_exists', (
        SELECT count(*) FROM traced_facts ANTI JOIN listing_dimension ON listing_id = listing_id_surrogate)),
    ('fact_daily_revenue', 'location_exists', (
        SELECT count(*) FROM traced_facts ANTI JOIN location_dimension USING (latitude, longitude))),
    ('fact_daily_revenue', 'date_exists', (SELECT count(*) FROM traced_facts ANTI JOIN date_dimension USING (date_id)))
) AS results(table_name, rule, violations)
