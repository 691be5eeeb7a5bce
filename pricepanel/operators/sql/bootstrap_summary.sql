SELECT exchange_id, base_asset, price AS current_price, ingested_at AS price_time, change_24h AS change_1h,
       change_24h, price AS min_price, ingested_at AS min_time, price AS max_price, ingested_at AS max_time
FROM quote_history
