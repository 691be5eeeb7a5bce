SELECT s.t AS snapshot_at, cur.exchange_id, cur.base_asset, 'listed' AS change
FROM (SELECT t, lag(t) OVER (ORDER BY t) AS p FROM (SELECT DISTINCT ingested_at AS t FROM quote_history)) s
JOIN (SELECT DISTINCT ingested_at, exchange_id, base_asset FROM quote_history
      WHERE exchange_id IS NOT NULL AND base_asset IS NOT NULL) cur ON cur.ingested_at = s.t
WHERE s.p IS NOT NULL AND NOT EXISTS (SELECT 1 FROM quote_history o WHERE o.ingested_at = s.p
      AND o.exchange_id = cur.exchange_id AND o.base_asset = cur.base_asset)
UNION ALL
SELECT s.t AS snapshot_at, prev.exchange_id, prev.base_asset, 'unlisted' AS change
FROM (SELECT t, lag(t) OVER (ORDER BY t) AS p FROM (SELECT DISTINCT ingested_at AS t FROM quote_history)) s
JOIN (SELECT DISTINCT ingested_at, exchange_id, base_asset FROM quote_history
      WHERE exchange_id IS NOT NULL AND base_asset IS NOT NULL) prev ON prev.ingested_at = s.p
WHERE NOT EXISTS (SELECT 1 FROM quote_history o WHERE o.ingested_at = s.t
      AND o.exchange_id = prev.exchange_id AND o.base_asset = prev.base_asset)
