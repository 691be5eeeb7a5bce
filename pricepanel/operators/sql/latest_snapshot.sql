SELECT * FROM daily WHERE price_time = (SELECT max(price_time) FROM daily)
