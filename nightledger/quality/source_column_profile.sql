WITH profiles AS (
    SELECT 'calendar' AS source, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
            max(CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' THEN length(COLUMNS(*)::VARCHAR) END)] AS "\0"
        FROM calendar) ON COLUMNS(*))
    UNION ALL
    SELECT 'listings', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
            max(CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' THEN length(COLUMNS(*)::VARCHAR) END)] AS "\0"
        FROM listing_rows) ON COLUMNS(*))
    UNION ALL
    SELECT 'listings_details', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
            max(CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' THEN length(COLUMNS(*)::VARCHAR) END)] AS "\0"
        FROM listings_details) ON COLUMNS(*))
    UNION ALL
    SELECT 'neighbourhoods', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
            max(CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' THEN length(COLUMNS(*)::VARCHAR) END)] AS "\0"
        FROM neighbourhoods) ON COLUMNS(*))
)
SELECT source, name AS column_name, value[1] AS row_count, value[1] - value[2] AS null_count,
    value[3] AS distinct_count, value[4]::INT AS max_length
FROM profiles WHERE name <> 'row_no'
