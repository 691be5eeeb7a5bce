WITH times AS (SELECT exchange_id, symbol, ingested_at AS t, min(status) AS status FROM quote_history
  WHERE exchange_id IS NOT NULL AND symbol IS NOT NULL GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY exchange_id, symbol ORDER BY t)
    - row_number() OVER (PARTITION BY exchange_id, symbol, status ORDER BY t) AS run FROM times),
periods AS (SELECT exchange_id, symbol, status, min(t) AS valid_from, count(*) AS n_snapshots FROM placed GROUP BY exchange_id, symbol, status, run)
SELECT exchange_id, symbol, status, valid_from, lead(valid_from) OVER (PARTITION BY exchange_id, symbol ORDER BY valid_from) AS valid_to, n_snapshots
FROM periods
