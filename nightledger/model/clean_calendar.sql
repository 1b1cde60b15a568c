SELECT row_no, listing_id, date, daily_price AS price, occupied_flag, bad_date, bad_price FROM calendar_rows
