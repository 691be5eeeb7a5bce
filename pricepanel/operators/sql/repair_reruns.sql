-- The upper median of a snapshot's row counts is how often it was appended.
WITH counted AS (SELECT *, count(*) AS n FROM quote_history GROUP BY ALL),
ranked AS (SELECT ingested_at, n, row_number() OVER (PARTITION BY ingested_at ORDER BY n DESC) AS r,
                  count(*) OVER (PARTITION BY ingested_at) AS d FROM counted),
runs AS (SELECT ingested_at, n AS k FROM ranked WHERE r = (d + 1) // 2)
SELECT * EXCLUDE (n, k, copy) FROM (
  SELECT counted.*, k, unnest(range((n + k - 1) // k)) AS copy FROM counted JOIN runs USING (ingested_at))
