SELECT ingested_at AS snapshot_at, exchange_id, base_asset, price, updated_at,
       epoch_us(ingested_at - updated_at) / 60000000.0 AS lag_minutes
FROM quote_history
WHERE epoch_us(ingested_at - updated_at) > CAST(3600000000 AS BIGINT)
