SELECT * FROM current_nights
