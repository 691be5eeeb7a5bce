"""Declared schemas of the feed, the stored tables and the report scopes.

Every stored price, percentage, spread and volume is a 32-bit float; times are
UTC timestamps. The input schema is always declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# An instrument is a venue plus an asset code, compared exactly.
KEY = ["exchange_id", "base_asset"]

MARKET = T.StructType(
    [
        T.StructField("exchange_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("base_asset", T.StringType()),
        T.StructField("quote_asset", T.StringType()),
        T.StructField("price_unconverted", T.FloatType()),
        T.StructField("price", T.FloatType()),
        T.StructField("change_24h", T.FloatType()),
        T.StructField("spread", T.FloatType()),
        T.StructField("volume_24h", T.FloatType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# One fetched page: an array of markets and an opaque cursor to the next page.
ENVELOPE = T.StructType(
    [
        T.StructField("markets", T.ArrayType(MARKET)),
        T.StructField("next", T.StringType()),
    ]
)

# The fields the feed declares non-null, in declaration order.
DECLARED_NON_NULL = [
    "exchange_id",
    "symbol",
    "base_asset",
    "quote_asset",
    "price",
    "change_24h",
    "updated_at",
]

QUOTES = T.StructType(
    [
        T.StructField("exchange_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("base_asset", T.StringType()),
        T.StructField("quote_asset", T.StringType()),
        T.StructField("price", T.FloatType()),
        T.StructField("change_24h", T.FloatType()),
        T.StructField("spread", T.FloatType()),
        T.StructField("volume_24h", T.FloatType()),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
QUOTE_COLUMNS = [f.name for f in QUOTES.fields]

DAILY = T.StructType(
    [
        T.StructField("exchange_id", T.StringType()),
        T.StructField("base_asset", T.StringType()),
        T.StructField("price", T.FloatType()),
        T.StructField("change_24h", T.FloatType()),
        T.StructField("price_time", T.TimestampType()),
        T.StructField("change_1h", T.FloatType()),
    ]
)
DAILY_COLUMNS = [f.name for f in DAILY.fields]

SUMMARY = T.StructType(
    [
        T.StructField("exchange_id", T.StringType()),
        T.StructField("base_asset", T.StringType()),
        T.StructField("current_price", T.FloatType()),
        T.StructField("price_time", T.TimestampType()),
        T.StructField("change_1h", T.FloatType()),
        T.StructField("change_24h", T.FloatType()),
        T.StructField("min_price", T.FloatType()),
        T.StructField("min_time", T.TimestampType()),
        T.StructField("max_price", T.FloatType()),
        T.StructField("max_time", T.TimestampType()),
    ]
)
SUMMARY_COLUMNS = [f.name for f in SUMMARY.fields]


# The lowest and highest price of each instrument in one hour of the daily table,
# and when each first occurred.
EXTREMES = T.StructType(
    [
        T.StructField("exchange_id", T.StringType()),
        T.StructField("base_asset", T.StringType()),
        T.StructField("min_price", T.FloatType()),
        T.StructField("min_time", T.TimestampType()),
        T.StructField("max_price", T.FloatType()),
        T.StructField("max_time", T.TimestampType()),
        T.StructField("hour", T.TimestampType()),
    ]
)

# Landing files whose rows are in history, and how many rows each gave.
LANDING_LOG = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("snapshot_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


# What a price drop did in one snapshot.
ALERT = T.StructType(
    [
        T.StructField("price_time", T.TimestampType()),
        T.StructField("change_1h", T.FloatType()),
        T.StructField("change_24h", T.FloatType()),
        T.StructField("price", T.FloatType()),
    ]
)

# One notice per price drop with the alerts it is made of, kept by the day it started on.
NOTICES = T.StructType(
    [
        T.StructField("exchange_id", T.StringType()),
        T.StructField("base_asset", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("n_snapshots", T.LongType()),
        T.StructField("worst_change_1h", T.FloatType()),
        T.StructField("worst_change_24h", T.FloatType()),
        T.StructField("low_price", T.FloatType()),
        T.StructField("closed_at", T.TimestampType()),
        T.StructField("alerts", T.ArrayType(ALERT)),
        T.StructField("day", T.TimestampType()),
    ]
)


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL text."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
