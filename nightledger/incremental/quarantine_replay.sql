WITH retried AS (
    SELECT c.row_no, l.surrogate, c.daily_price, c.occupied_flag,
        coalesce(c.date, CASE
            WHEN regexp_full_match(raw.date, '\d\d/\d\d/\d{4}') AND raw.date[7:] > '0000'
                THEN try_strptime(raw.date, '%d/%m/%Y')::DATE
            WHEN regexp_full_match(raw.date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND raw.date >= '0001'
                THEN try_cast(raw.date[:10] AS DATE) END) AS day,
        CASE WHEN l.id IS NULL THEN 'unknown_listing' WHEN bad_date AND day IS NULL THEN 'bad_date'
            WHEN bad_price THEN 'bad_price' ELSE 'released' END AS status,
        l.id IS NOT NULL AND NOT bad_date AND NOT bad_price AS was_loaded
    FROM calendar_rows c JOIN calendar raw USING (row_no) LEFT JOIN kept_listings l ON l.id = c.listing_id
), published AS (
    SELECT *, count(*) OVER (PARTITION BY surrogate, day) AS fact_rows,
        NOT bool_or(was_loaded) OVER (PARTITION BY day) AS is_new_date
    FROM retried WHERE status = 'released'
)
SELECT r.row_no, r.status, p.surrogate AS listing_id, p.date_id, p.daily_price, p.occupied_flag, p.day AS full_date,
    p.fact_rows
FROM retried r
LEFT JOIN (SELECT *, dense_rank() OVER (ORDER BY is_new_date, day NULLS LAST) AS date_id FROM published) p USING (row_no)
WHERE NOT r.was_loaded
