"""Spark-native analytics for periodic market-price snapshots.

Flatten JSON quote pages into a history table, keep a rolling 24-hour price
series with hourly percent changes, summarise each instrument's current price,
low and high, and answer portfolio, exchange and dashboard reports, as batch
backfills, incremental refreshes or Structured Streaming jobs.
"""
