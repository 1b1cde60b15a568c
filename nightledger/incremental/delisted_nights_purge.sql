SELECT e.id AS listing_id, e.changed_at::DATE AS delisted_on,
    count(c.row_no) FILTER (c.date > e.changed_at::DATE) AS deleted_rows,
    count(c.row_no) FILTER ((c.date > e.changed_at::DATE) IS NOT TRUE) AS remaining_rows
FROM last_edits e LEFT JOIN calendar_rows c ON c.listing_id = e.id WHERE e.delisted GROUP BY 1, 2
