SELECT listing_id, year(date)::INT AS year, host_id, room_type, count(*)::INT AS occupied_nights,
    list(date ORDER BY date)[61] AS passed_on
FROM home_nights WHERE occupied_flag = 1 GROUP BY 1, 2, 3, 4 HAVING count(*) > 60
