-- The terms that the queries' SQL statements share. They favour plainness over speed.
WITH
constants AS (
    SELECT
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$' AS padding,
        -- The texts that stand for a missing value.
        ['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
         '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS markers
),

-- Every date and price text with its reading.
date_texts AS (
    SELECT text,
        CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001'
            THEN try_cast(text AS DATE) END AS value,
        value IS NULL AND NOT list_contains(markers, text) AS malformed
    FROM (SELECT date FROM calendar UNION SELECT date FROM calendar_updates) AS texts(text), constants
),
price_texts AS (
    SELECT text,
        regexp_replace(regexp_replace(text, '[$,]', '', 'g'), padding, '', 'g') AS digits,
        CASE WHEN regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(digits AS DOUBLE)) THEN try_cast(digits AS DOUBLE) END AS value,
        value IS NULL AND NOT list_contains(markers, text) AS malformed
    FROM (SELECT price FROM calendar UNION SELECT price FROM calendar_updates) AS texts(text), constants
),

-- The calendar and its feed, typed.
calendar_rows AS (
    SELECT c.row_no, c.listing_id, d.value AS date, p.value AS daily_price,
        (c.available IS DISTINCT FROM 't')::INT AS occupied_flag,
        coalesce(d.malformed, false) AS bad_date, coalesce(p.malformed, false) AS bad_price
    FROM calendar c LEFT JOIN date_texts d ON d.text = c.date LEFT JOIN price_texts p ON p.text = c.price
),
first_nights AS (
    SELECT * FROM calendar_rows WHERE listing_id IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing_id, date ORDER BY row_no) = 1
),
night_updates AS (
    SELECT DISTINCT u.update_id, u.listing_id, d.value AS date, p.value AS daily_price,
        (u.available IS DISTINCT FROM 't')::INT AS occupied_flag, u.changed_at, u.received_at,
        coalesce(d.malformed, false) AS bad_date, coalesce(p.malformed, false) AS bad_price
    FROM calendar_updates u LEFT JOIN date_texts d ON d.text = u.date LEFT JOIN price_texts p ON p.text = u.price
),
usable_updates AS (SELECT * FROM night_updates WHERE listing_id IS NOT NULL AND date IS NOT NULL),
updated_nights AS (
    SELECT * FROM usable_updates
    QUALIFY row_number() OVER (PARTITION BY listing_id, date ORDER BY changed_at DESC, update_id DESC) = 1
),
current_nights AS (
    SELECT listing_id, date, daily_price, occupied_flag, update_id FROM updated_nights
    UNION ALL
    SELECT listing_id, date, daily_price, occupied_flag, NULL
    FROM first_nights ANTI JOIN updated_nights USING (listing_id, date)
),

-- Listings, their feed, their details and their boroughs.
listing_rows AS (
    SELECT * REPLACE (
        CASE WHEN NOT isnan(latitude) THEN latitude END AS latitude,
        CASE WHEN NOT isnan(longitude) THEN longitude END AS longitude,
        CASE WHEN NOT isnan(price) THEN price END AS price)
    FROM listings
),
keyed_listings AS (
    SELECT *, row_number() OVER (ORDER BY row_no) AS surrogate
    FROM (SELECT * FROM listing_rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1)
),
listing_edits AS (
    SELECT DISTINCT * REPLACE (
        CASE WHEN NOT isnan(latitude) THEN latitude END AS latitude,
        CASE WHEN NOT isnan(longitude) THEN longitude END AS longitude,
        CASE WHEN NOT isnan(price) THEN price END AS price,
        coalesce(delisted, false) AS delisted)
    FROM listing_updates
),
last_edits AS (
    SELECT * FROM listing_edits WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
),
late_listings AS (
    SELECT *, (SELECT count(*) FROM keyed_listings) + row_number() OVER (ORDER BY received_at, update_id) AS surrogate
    FROM (
        SELECT * FROM listing_edits ANTI JOIN listings USING (id) WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, update_id) = 1)
),
first_details AS (
    SELECT d.*, lower(regexp_replace(neighbourhood_cleansed, padding, '', 'g')) AS neighborhood,
        lower(regexp_replace(city, padding, '', 'g')) AS city_name
    FROM listings_details d, constants QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1
),
lookup_rows AS (
    SELECT n.*, lower(regexp_replace(neighbourhood, padding, '', 'g')) AS neighborhood FROM neighbourhoods n, constants
),
boroughs AS (
    SELECT neighborhood, neighbourhood_group AS borough FROM lookup_rows
    QUALIFY row_number() OVER (PARTITION BY neighborhood ORDER BY row_no) = 1
),
homes AS (
    SELECT l.id AS listing_id, l.host_id, l.room_type, l.latitude, l.longitude, l.price, l.minimum_nights,
        d.property_type, d.city_name AS city, d.neighborhood, b.borough
    FROM keyed_listings l
    LEFT JOIN first_details d ON d.id = l.id
    LEFT JOIN boroughs b ON b.neighborhood IS NOT DISTINCT FROM d.neighborhood
    WHERE l.id IS NOT NULL
),
home_rows AS (
    SELECT *, CASE WHEN occupied_flag = 1 THEN coalesce(daily_price, price) END AS earned
    FROM calendar_rows JOIN homes USING (listing_id)
),
home_nights AS (SELECT * FROM home_rows SEMI JOIN first_nights USING (row_no)),

-- The star schema.
seasons AS (
    SELECT unnest(range(1, 13)) AS month_no,
        unnest(['Winter', 'Winter', 'Spring', 'Spring', 'Spring', 'Summer',
                'Summer', 'Summer', 'Fall', 'Fall', 'Fall', 'Winter']) AS season
),
listing_dimension AS (
    SELECT l.surrogate AS listing_id_surrogate, l.id AS "ListingID_BK", l.name AS listing_name, d.property_type,
        l.room_type, l.host_name AS host, d.description
    FROM keyed_listings l LEFT JOIN first_details d ON d.id IS NOT DISTINCT FROM l.id
),
location_dimension AS (
    SELECT d.neighborhood, d.city, l.latitude, l.longitude, b.borough
    FROM (SELECT * FROM listing_rows QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY row_no) = 1) l
    LEFT JOIN first_details d ON d.id IS NOT DISTINCT FROM l.id
    LEFT JOIN boroughs b ON b.neighborhood IS NOT DISTINCT FROM d.neighborhood
),
described_dates AS (
    SELECT full_date, day(full_date)::INT AS day, month(full_date)::INT AS month, quarter(full_date)::INT AS quarter,
        year(full_date)::INT AS year, weekofyear(full_date)::INT AS week, coalesce(season, 'Fall') AS season
    FROM (SELECT value FROM date_texts UNION SELECT NULL) AS dates(full_date)
    LEFT JOIN seasons ON month_no = month(full_date)
),
date_dimension AS (
    SELECT row_number() OVER (ORDER BY full_date NULLS LAST) AS date_id, d.*
    FROM described_dates d SEMI JOIN calendar_rows c ON c.date IS NOT DISTINCT FROM d.full_date
),
traced_facts AS (
    SELECT c.daily_price, c.occupied_flag, l.price AS default_price, k.surrogate AS listing_id, k.latitude, k.longitude,
        d.date_id, c.row_no, c.listing_id AS source_id
    FROM calendar_rows c
    LEFT JOIN listing_rows l ON l.id IS NOT DISTINCT FROM c.listing_id
    LEFT JOIN keyed_listings k ON k.id IS NOT DISTINCT FROM c.listing_id
    LEFT JOIN date_dimension d ON d.full_date IS NOT DISTINCT FROM c.date
),
misplaced_facts AS (
    SELECT f.row_no, f.listing_id, f.latitude, e.latitude_raw, f.longitude, e.longitude_raw
    FROM traced_facts f
    LEFT JOIN (
        SELECT id, arg_min(latitude, row_no) AS latitude_raw, arg_min(longitude, row_no) AS longitude_raw
        FROM listing_rows GROUP BY id) e ON e.id = f.source_id
    WHERE (f.latitude = e.latitude_raw AND f.longitude = e.longitude_raw) IS NOT TRUE
),
check_results AS (
    SELECT *, violations = 0 AS passed FROM (VALUES
        (1, 'listing_ids', (
            SELECT count(*) FROM (SELECT DISTINCT id FROM listing_rows)
            ANTI JOIN listing_dimension ON id = "ListingID_BK")),
        (2, 'location_pairs', (
            SELECT count(*) FROM (SELECT DISTINCT latitude, longitude FROM listing_rows)
            ANTI JOIN location_dimension USING (latitude, longitude))),
        (3, 'fact_coordinates', (SELECT count(*) FROM misplaced_facts)),
        (4, 'fact_row_count', abs((SELECT count(*) FROM traced_facts) - (SELECT count(*) FROM calendar)))
    ) AS results(check_no, check_name, violations)
),

-- What is left after the quarantine.
kept_listings AS (
    SELECT *, row_number() OVER (ORDER BY row_no) AS surrogate
    FROM (
        SELECT * FROM listing_rows WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1)
),
kept_facts AS (
    SELECT daily_price, occupied_flag, price AS default_price, surrogate AS listing_id, latitude, longitude,
        dense_rank() OVER (ORDER BY date NULLS LAST) AS date_id
    FROM calendar_rows c JOIN kept_listings l ON l.id = c.listing_id WHERE NOT bad_date AND NOT bad_price
)
