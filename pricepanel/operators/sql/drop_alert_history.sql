SELECT exchange_id, base_asset, price_time, price, change_1h, change_24h FROM daily_all
WHERE change_1h <= -5 OR change_24h <= -5
