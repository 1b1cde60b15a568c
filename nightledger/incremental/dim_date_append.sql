SELECT *, false AS appended FROM date_dimension
UNION ALL
SELECT (SELECT count(*) FROM date_dimension) + row_number() OVER (ORDER BY full_date), *, true
FROM described_dates ANTI JOIN date_dimension USING (full_date)
WHERE full_date IN (SELECT date FROM night_updates)
