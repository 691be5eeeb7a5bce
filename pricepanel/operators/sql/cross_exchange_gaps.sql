WITH offers AS (SELECT ingested_at, base_asset, exchange_id, min(price) AS price FROM quote_history
  WHERE exchange_id IS NOT NULL AND base_asset IS NOT NULL AND price > 0 GROUP BY ALL),
ranked AS (SELECT *, count(*) OVER w AS n, row_number() OVER (w ORDER BY price, exchange_id) AS cheap,
  row_number() OVER (w ORDER BY price DESC, exchange_id) AS dear FROM offers WINDOW w AS (PARTITION BY ingested_at, base_asset))
SELECT l.ingested_at AS snapshot_at, l.base_asset, l.n AS n_exchanges, l.exchange_id AS low_exchange, l.price AS low_price,
  h.exchange_id AS high_exchange, h.price AS high_price, (h.price::DOUBLE - l.price::DOUBLE) * 100 / l.price::DOUBLE AS gap_pct
FROM ranked l JOIN ranked h ON l.ingested_at = h.ingested_at AND l.base_asset = h.base_asset
WHERE l.cheap = 1 AND h.dear = 1 AND l.n > 1
