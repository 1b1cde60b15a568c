SELECT latitude, longitude, count(*) AS source_rows
FROM (SELECT latitude, longitude FROM listing_rows UNION ALL SELECT latitude, longitude FROM listing_edits)
ANTI JOIN listing_rows USING (latitude, longitude)
GROUP BY latitude, longitude
