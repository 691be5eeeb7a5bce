WITH offers AS (SELECT DISTINCT ingested_at, exchange_id, symbol, base_asset, quote_asset, price::DOUBLE AS price, volume_24h::DOUBLE AS volume
  FROM quote_history WHERE exchange_id IS NOT NULL AND base_asset IS NOT NULL AND price > 0 AND volume_24h > 0),
shares AS (SELECT *, sum(volume) OVER (PARTITION BY ingested_at, base_asset, exchange_id) AS venue FROM offers)
SELECT ingested_at AS snapshot_at, base_asset, count(DISTINCT exchange_id) AS n_exchanges, sum(volume) AS total_volume,
       sum(price * volume) / sum(volume) AS reference_price, max(venue) / sum(volume) AS top_share
FROM shares GROUP BY ALL
