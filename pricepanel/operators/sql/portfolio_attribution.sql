WITH ends AS (SELECT max(ingested_at) AS t, (SELECT min(ingested_at) FROM quote_history
    WHERE ingested_at >= (SELECT max(ingested_at) FROM quote_history) - INTERVAL 1442 MINUTE) AS b FROM quote_history),
prices AS (SELECT exchange_id, base_asset, ingested_at, avg(DISTINCT price::DOUBLE) AS price FROM quote_history
  WHERE price IS NOT NULL AND ingested_at IN (SELECT t FROM ends UNION SELECT b FROM ends) GROUP BY ALL),
positions AS (SELECT watchlist_id, exchange_id, base_asset, sum(quantity) AS quantity,
    (SELECT price FROM prices p, ends WHERE ingested_at = b AND p.exchange_id = h.exchange_id AND p.base_asset = h.base_asset) AS price_before,
    (SELECT price FROM prices p, ends WHERE ingested_at = t AND p.exchange_id = h.exchange_id AND p.base_asset = h.base_asset) AS price_now
  FROM holdings h WHERE quantity IS NOT NULL GROUP BY watchlist_id, exchange_id, base_asset)
SELECT *, quantity * (price_now - price_before) AS gain,
       gain * 100 / nullif(sum(quantity * price_before) OVER (PARTITION BY watchlist_id), 0) AS contribution_pct
FROM positions WHERE price_before IS NOT NULL AND price_now IS NOT NULL
