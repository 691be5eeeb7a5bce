WITH prices AS (SELECT exchange_id, base_asset, ingested_at, avg(DISTINCT price::DOUBLE) AS price FROM quote_history
  WHERE price IS NOT NULL GROUP BY ALL)
SELECT watchlist_id, ingested_at AS snapshot_at, sum(quantity * price) AS value, count(*) AS n_lots
FROM holdings JOIN prices USING (exchange_id, base_asset) WHERE quantity IS NOT NULL GROUP BY ALL
