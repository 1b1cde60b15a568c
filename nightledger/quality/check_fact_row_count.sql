SELECT source_id AS listing_id, count(DISTINCT row_no) AS calendar_rows, count(*) AS fact_rows,
    count(*) - count(DISTINCT row_no) AS extra_rows
FROM traced_facts GROUP BY source_id HAVING extra_rows <> 0
