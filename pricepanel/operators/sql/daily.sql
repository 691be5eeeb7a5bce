-- Rolling daily table: every quote at snapshot t paired with the quotes of the
-- same instrument at t's baseline (earliest snapshot within 62 minutes), kept
-- for 24 h 2 min (1442 minutes) before the newest snapshot.
SELECT c.exchange_id, c.base_asset, c.price, c.change_24h, c.ingested_at AS price_time,
       CAST((CAST(c.price AS DOUBLE) - CAST(o.price AS DOUBLE)) * 100
            / NULLIF(CAST(o.price AS DOUBLE), 0) AS FLOAT) AS change_1h
FROM quote_history c
JOIN (SELECT t1.t, (SELECT min(t2.t) FROM (SELECT DISTINCT ingested_at AS t FROM quote_history) t2
                    WHERE t2.t >= t1.t - INTERVAL 62 MINUTE AND t2.t <= t1.t) AS b
      FROM (SELECT DISTINCT ingested_at AS t FROM quote_history) t1) base
  ON c.ingested_at = base.t
JOIN quote_history o
  ON o.exchange_id = c.exchange_id AND o.base_asset = c.base_asset AND o.ingested_at = base.b
WHERE c.ingested_at >= (SELECT max(ingested_at) FROM quote_history) - INTERVAL 1442 MINUTE
