WITH edits AS (
    SELECT * FROM listing_edits WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
), keys AS (
    SELECT id, surrogate FROM kept_listings
    UNION ALL
    SELECT id, (SELECT count(*) FROM kept_listings) + row_number() OVER (ORDER BY received_at, update_id)
    FROM (
        SELECT * FROM edits ANTI JOIN kept_listings USING (id)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, update_id) = 1)
), states AS (
    SELECT * FROM (SELECT * FROM edits UNION ALL BY NAME SELECT * EXCLUDE (surrogate) FROM kept_listings)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
), changes AS (
    SELECT * FROM usable_updates WHERE NOT bad_price
    QUALIFY row_number() OVER (PARTITION BY listing_id, date ORDER BY changed_at DESC, update_id DESC) = 1
), nights AS (
    SELECT listing_id AS id, date, daily_price, occupied_flag FROM changes
    UNION ALL
    SELECT listing_id, date, daily_price, occupied_flag FROM calendar_rows ANTI JOIN changes USING (listing_id, date)
    WHERE NOT bad_date AND NOT bad_price AND listing_id IN (SELECT id FROM kept_listings)
)
SELECT daily_price, occupied_flag, price AS default_price, surrogate AS listing_id, latitude, longitude,
    id AS "ListingID_BK", name AS listing_name, date AS full_date
FROM nights JOIN keys USING (id) JOIN states USING (id)
