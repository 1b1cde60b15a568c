WITH states AS (
    SELECT id, name, host_name, room_type, latitude, longitude, price, delisted, changed_at AS valid_from
    FROM listing_edits QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY update_id DESC) = 1
    UNION ALL
    SELECT id, name, host_name, room_type, latitude, longitude, price, false, NULL FROM keyed_listings
),
versions AS (
    SELECT * FROM (
        SELECT *, dense_rank() OVER (ORDER BY name, host_name, room_type, latitude, longitude, price, delisted) AS state
        FROM states WHERE id IS NOT NULL)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST)
)
SELECT id AS listing_id, (row_number() OVER history)::INT AS version, name, host_name, room_type, latitude, longitude,
    price, delisted, valid_from, lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM versions WINDOW history AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
