SELECT avg(CAST(change_1h AS DOUBLE)) AS avg_change_1h FROM scoped_daily
WHERE price_time = (SELECT min(min_time) FROM scoped_summary
                    WHERE change_24h = (SELECT min(change_24h) FROM scoped_summary))
