-- Usual instruments are those in at least half of the snapshots of the 62 minutes before.
WITH seen AS (SELECT DISTINCT exchange_id, base_asset, ingested_at AS t FROM quote_history
              WHERE exchange_id IS NOT NULL AND base_asset IS NOT NULL),
times AS (SELECT DISTINCT ingested_at AS t FROM quote_history),
spans AS (SELECT a.t, b.t AS b, count(*) OVER (PARTITION BY a.t) AS n
          FROM times a JOIN times b ON b.t >= a.t - INTERVAL 62 MINUTE AND b.t < a.t),
usual AS (SELECT spans.t, exchange_id, base_asset FROM spans JOIN seen ON seen.t = spans.b
          GROUP BY spans.t, spans.n, exchange_id, base_asset HAVING 2 * count(*) >= spans.n)
SELECT u.exchange_id, u.t AS snapshot_at, count(*) AS n_usual, count(s.t) AS n_present,
       count(s.t)::DOUBLE / count(*) AS share,
       count(*) FILTER (s.t IS NULL AND EXISTS (SELECT 1 FROM seen l WHERE l.exchange_id = u.exchange_id
                                                AND l.base_asset = u.base_asset AND l.t > u.t)) AS n_returning
FROM usual u LEFT JOIN seen s USING (exchange_id, base_asset, t)
GROUP BY u.exchange_id, u.t
