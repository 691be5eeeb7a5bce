SELECT exchange_id, base_asset, price, change_24h, ingested_at AS price_time, CAST(0 AS FLOAT) AS change_1h
FROM quote_history
