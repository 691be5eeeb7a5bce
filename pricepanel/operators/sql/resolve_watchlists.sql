WITH listed AS (SELECT DISTINCT exchange_id AS e, base_asset AS a FROM quote_history WHERE exchange_id IS NOT NULL AND base_asset IS NOT NULL),
typed AS (SELECT DISTINCT watchlist_id, exchange_id, base_asset FROM watchlist_entries),
matches AS (SELECT t.*, count(e) AS alike, coalesce(bool_or(e = exchange_id AND a = base_asset), false) AS same, min(e) AS e, min(a) AS a
  FROM typed t LEFT JOIN listed ON lower(regexp_replace(e, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(exchange_id, '^\s+|\s+$', '', 'g'))
    AND lower(regexp_replace(a, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(base_asset, '^\s+|\s+$', '', 'g')) GROUP BY ALL)
SELECT watchlist_id, exchange_id, base_asset,
       CASE WHEN same THEN 'exact' WHEN alike = 1 THEN 'corrected' WHEN alike > 1 THEN 'ambiguous' ELSE 'unknown' END AS status,
       CASE WHEN same THEN exchange_id WHEN alike = 1 THEN e END AS listed_exchange,
       CASE WHEN same THEN base_asset WHEN alike = 1 THEN a END AS listed_asset
FROM matches
