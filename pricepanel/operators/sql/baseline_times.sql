SELECT t1.t AS snapshot_at, b.b AS baseline_at, epoch_us(t1.t - b.b) / 60000000.0 AS minutes_back
FROM (SELECT DISTINCT ingested_at AS t FROM quote_history) t1,
     LATERAL (SELECT min(t2.ingested_at) AS b FROM quote_history t2
              WHERE t2.ingested_at >= t1.t - INTERVAL 62 MINUTE AND t2.ingested_at <= t1.t) b
