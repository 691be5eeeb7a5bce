SELECT ingested_at AS snapshot_at, count(*) AS n_rows,
       count(DISTINCT CASE WHEN exchange_id IS NOT NULL AND base_asset IS NOT NULL
                           THEN exchange_id || chr(0) || base_asset END) AS n_instruments,
       count(*) FILTER (WHERE price IS NULL) AS n_null_price,
       epoch_us(ingested_at - (SELECT max(q2.ingested_at) FROM quote_history q2
                               WHERE q2.ingested_at < q.ingested_at)) / 60000000.0 AS gap_minutes
FROM quote_history q GROUP BY ingested_at
