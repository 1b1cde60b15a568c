SELECT row_number() OVER (ORDER BY row_no) AS night_key, *
FROM (
    SELECT row_no, listing_id, date, available, price, count(*) OVER (PARTITION BY listing_id, date) AS copies
    FROM calendar QUALIFY row_number() OVER (PARTITION BY listing_id, date ORDER BY row_no) = 1)
