WITH prices AS (SELECT exchange_id, base_asset, avg(DISTINCT price::DOUBLE) AS price FROM quote_history
  WHERE price IS NOT NULL AND ingested_at = (SELECT max(ingested_at) FROM quote_history) GROUP BY ALL),
positions AS (SELECT watchlist_id, exchange_id, base_asset, sum(quantity) AS quantity, min(price) AS price, sum(quantity * price) AS value
  FROM holdings JOIN prices USING (exchange_id, base_asset) WHERE quantity IS NOT NULL GROUP BY ALL)
SELECT *, value * 100 / nullif(sum(value) OVER (PARTITION BY watchlist_id), 0) AS share_pct FROM positions
