SELECT id AS listing_id, count(*) AS source_rows
FROM (SELECT id FROM listings UNION ALL SELECT id FROM listing_edits) ANTI JOIN listings USING (id)
GROUP BY id
