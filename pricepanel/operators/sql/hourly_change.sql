SELECT * FROM daily_all WHERE price_time = (SELECT max(ingested_at) FROM quote_history)
