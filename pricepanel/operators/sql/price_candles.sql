SELECT exchange_id, base_asset, date_trunc('hour', ingested_at) AS candle_at,
  arg_min(low_price, ingested_at) AS open, max(high_price) AS high, min(low_price) AS low,
  arg_max(low_price, ingested_at) AS close, count(*) AS n_snapshots
FROM (SELECT exchange_id, base_asset, ingested_at, min(price) AS low_price, max(price) AS high_price FROM quote_history
  WHERE exchange_id IS NOT NULL AND base_asset IS NOT NULL AND price IS NOT NULL GROUP BY ALL)
GROUP BY ALL
