WITH times AS (SELECT exchange_id, base_asset, ingested_at AS t, min(price) AS low, max(price) AS high FROM quote_history
  WHERE exchange_id IS NOT NULL AND base_asset IS NOT NULL AND price IS NOT NULL GROUP BY ALL),
ranges AS (SELECT a.exchange_id, a.base_asset, a.t, a.low, a.high, min(b.low) AS lowest, max(b.high) AS highest
  FROM times a JOIN times b ON a.exchange_id = b.exchange_id AND a.base_asset = b.base_asset AND b.t < a.t AND b.t >= a.t - INTERVAL 1442 MINUTE
  WHERE EXISTS (FROM times o WHERE o.exchange_id = a.exchange_id AND o.base_asset = a.base_asset AND o.t <= a.t - INTERVAL 24 HOUR)
  GROUP BY ALL),
broken AS (SELECT *, 'high' AS direction, high AS price, highest AS previous FROM ranges WHERE high > highest
  UNION ALL SELECT *, 'low', low, lowest FROM ranges WHERE low < lowest)
SELECT t AS snapshot_at, exchange_id, base_asset, direction, price, previous AS previous_price,
       (SELECT min(o.t) FROM times o WHERE o.exchange_id = r.exchange_id AND o.base_asset = r.base_asset AND o.t < r.t
          AND o.t >= r.t - INTERVAL 1442 MINUTE AND CASE direction WHEN 'high' THEN o.high ELSE o.low END = r.previous) AS previous_at
FROM broken r
