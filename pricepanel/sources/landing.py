"""Landing files: raw JSON pages fetched from the feed.

A landing table (or a file stream) holds one row per fetched file with its
path and body. Bodies are parsed with the declared envelope schema, never an
inferred one. Only the first JSON document of a body counts; a value of the
wrong JSON type becomes NULL without losing the rest of the row. The snapshot
stamp of a page is the UTC time in its path segment ``at=...Z``, never the
processing clock, so a late or replayed page keeps its own snapshot.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepanel.functions.expressions import minutes_between, stamp_from_path
from pricepanel.schemas import DECLARED_NON_NULL, MARKET, QUOTE_COLUMNS

# Parse options: quoted "NaN"/"Infinity" are not numbers here.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}

# Allowed delay between a page's snapshot stamp and its arrival: one cycle.
REFRESH_INTERVAL = timedelta(minutes=10)


def first_document_complete(body: Column) -> Column:
    """The body's first JSON document is a complete JSON object."""
    return F.json_object_keys(body).isNotNull()


def has_trailing_content(body: Column) -> Column:
    """Non-white-space text follows a complete first document.

    Wrapped as an array element and as an object value, a lone document stays
    valid JSON under both wrappings; any trailing text breaks at least one.
    """
    as_element = F.json_array_length(F.concat(F.lit("["), body, F.lit("\n]")))
    as_value = F.json_object_keys(F.concat(F.lit('{"v":'), body, F.lit("\n}")))
    return first_document_complete(body) & (as_element.isNull() | as_value.isNull())


def _is_text(value: Column, path: str) -> Column:
    """The JSON value at ``path`` of a variant is a string."""
    return F.schema_of_variant(F.try_variant_get(value, path, "variant")) == "STRING"


def _with_fields(element: Column) -> Column:
    """A market of any JSON type beside its fields, read with the declared types."""
    return F.struct(element.alias("raw"), F.from_json(F.to_json(element), MARKET, JSON_OPTIONS).alias("typed"))


def _market(element: Column) -> Column:
    """The market that ``_with_fields`` read.

    JSON null stays null. Fields of another JSON type are null, and an element
    that is no object is a market without any field, so it still counts as a row.
    """
    raw, typed = element["raw"], element["typed"]
    # The reader would turn numbers into text and text fields' numbers into dates.
    fields = [
        (typed[f.name] if isinstance(f.dataType, T.FloatType) else F.when(_is_text(raw, f"$.{f.name}"), typed[f.name]))
        .alias(f.name)
        for f in MARKET.fields
    ]
    return F.when(~_is_null(raw), F.struct(*fields))


def _is_null(element: Column) -> Column:
    return element.isNull() | (F.schema_of_variant(element) == "VOID")


def typed_markets(markets: Column) -> Column:
    """An array of markets with the declared types. To get rows, explode first:
    ``flatten_bodies`` is several times faster."""
    return F.transform(F.transform(markets, _with_fields), _market)


def parse_bodies(landing: DataFrame, body: str = "body", path: str = "file_path") -> DataFrame:
    """Landing rows with ``snapshot_at``, ``parsed``, and the ``markets`` (of any
    JSON type) and ``next_cursor`` of the first document.

    A body whose first document is incomplete has neither.
    """
    parsed = first_document_complete(F.col(body))
    raw = F.from_json(F.when(parsed, F.col(body)), "markets array<variant>, next variant", JSON_OPTIONS)
    rows = landing.select("*", stamp_from_path(F.col(path)).alias("snapshot_at"), parsed.alias("parsed"), raw.alias("_document"))
    cursor = F.col("_document.next")
    return rows.select(
        *[c for c in rows.columns if c not in ("_document", "markets", "next_cursor")],
        F.col("_document.markets").alias("markets"),
        F.when(_is_text(cursor, "$"), F.try_variant_get(cursor, "$", "string")).alias("next_cursor"),
    )


def parse_envelopes(landing: DataFrame) -> DataFrame:
    """One row per landing file: what its first document holds."""
    markets = F.coalesce("markets", F.array().cast("array<variant>"))
    return parse_bodies(landing).select(
        "file_path",
        "snapshot_at",
        "parsed",
        F.when(F.col("parsed"), F.size(markets)).cast("bigint").alias("n_markets"),
        F.when(F.col("parsed"), F.size(F.filter(markets, _is_null))).cast("bigint").alias("n_null_markets"),
        "next_cursor",
        has_trailing_content(F.col("body")).alias("trailing_content"),
    )


def quarantine_bad_documents(landing: DataFrame) -> DataFrame:
    """Files whose body is not exactly one complete JSON envelope."""
    b = F.col("body")
    reason = (
        F.when(~first_document_complete(b), F.lit("unparsable"))
        .when(has_trailing_content(b), F.lit("trailing_content"))
    )
    return landing.select("file_path", "landed_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def _quotes(markets: DataFrame, keep: list[str]) -> DataFrame:
    """History rows of markets ``m`` at their ``snapshot_at``."""
    fields = [F.col(f"m.{c}").alias(c) for c in QUOTE_COLUMNS if c != "ingested_at"]
    return markets.select(*keep, *fields, F.col("snapshot_at").alias("ingested_at"))


def flatten_bodies(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per market element of every parsed body, stamped with the
    snapshot time; a null element gives a row of NULL market fields."""
    keep = keep or []
    # A plain explode would read each body twice more, to filter out empty arrays.
    elements = parsed.select(*keep, "snapshot_at", F.posexplode_outer("markets").alias("_at", "m")).where("_at is not null")
    # Each element is read once here, however many of its fields are used below.
    elements = elements.select(*keep, "snapshot_at", _with_fields(F.col("m")).alias("m"))
    return _quotes(elements.select(*keep, "snapshot_at", _market(F.col("m")).alias("m")), keep)


def flatten_snapshot_quotes(landing: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Quote rows of every landing file, in the history schema. No filtering,
    validation or deduplication: a page delivered twice gives its rows twice.
    ``keep`` carries landing columns (such as ``file_path``) along."""
    return flatten_bodies(parse_bodies(landing), keep)


def ingest_snapshot(envelopes: DataFrame, at=None) -> DataFrame:
    """Quote rows of envelopes whose ``markets`` have the declared types (one
    snapshot), every row stamped with the same time ``at`` (a datetime literal, so
    the stamp does not change between actions). Without ``at`` the rows keep the
    stamp of their landing path, which parsing put in ``snapshot_at``."""
    if at is not None:
        envelopes = envelopes.withColumn("snapshot_at", F.lit(at).cast("timestamp"))
    return _quotes(envelopes.select("snapshot_at", F.explode("markets").alias("m")), [])


def violated_fields() -> Column:
    """Comma-joined names of the declared non-null fields that are NULL."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in DECLARED_NON_NULL])


def validate_declared_fields(landing: DataFrame) -> DataFrame:
    """Flattened rows that break a declared non-null field, with their file."""
    rows = flatten_snapshot_quotes(landing, keep=["file_path"])
    return (
        rows.select("file_path", "exchange_id", "base_asset", "ingested_at", violated_fields().alias("violated"))
        .where(F.col("violated") != "")
    )


def landed_snapshots(landing: DataFrame) -> DataFrame:
    """The distinct snapshot times of the files, from their paths alone."""
    stamps = landing.select(stamp_from_path(F.col("file_path")).alias("ingested_at"))
    return stamps.where("ingested_at is not null").distinct()


def unstamped_files(landing: DataFrame) -> DataFrame:
    """Files whose path names no valid snapshot time. They can't be placed in
    history and are never recorded as consumed; rename them to land them."""
    return landing.where(stamp_from_path(F.col("file_path")).isNull()).select("file_path", "landed_at")


def missing_pages(landing: DataFrame) -> DataFrame:
    """Gaps in the numbered pages of each snapshot: the first page to fetch again
    (``first_missing``) and the next one that is there (``resumes_at``, if any).

    A page is there if one of its files, retried or not, can be read. A page with a
    cursor says that another one follows; complete snapshots have no row.
    """
    page = F.regexp_extract("file_path", r"page-(\d+)", 1).try_cast("bigint")
    files = parse_bodies(landing).select(
        "snapshot_at", page.alias("page"), "parsed", (F.col("parsed") & F.col("next_cursor").isNotNull()).alias("goes_on")
    )
    pages = files.where("snapshot_at is not null and page is not null").groupBy("snapshot_at", "page")
    pages = pages.agg(F.max("parsed").alias("parsed"), F.max("goes_on").alias("goes_on"))
    there = F.collect_list(F.when(F.col("parsed"), F.struct("page", "goes_on")))
    # A page before the first one that goes on makes the start a gap like any other.
    start = F.array(F.struct(F.lit(-1).cast("bigint").alias("page"), F.lit(True).alias("goes_on")))
    runs = pages.groupBy("snapshot_at").agg(F.concat(start, F.array_sort(there)).alias("runs"))

    def gap(this: Column, i: Column) -> Column:
        following = F.get("runs", i + 1)["page"]
        broken = this["goes_on"] & ~following.eqNullSafe(this["page"] + 1)
        return F.when(broken, F.struct((this["page"] + 1).alias("first_missing"), following.alias("resumes_at")))

    gaps = F.filter(F.transform("runs", gap), lambda g: g.isNotNull())
    return runs.select("snapshot_at", F.inline(gaps))


def late_files(landing: DataFrame, allowed: timedelta = REFRESH_INTERVAL) -> DataFrame:
    """Files that landed more than ``allowed`` after their snapshot stamp."""
    stamp = stamp_from_path(F.col("file_path"))
    late = landing.select("file_path", stamp.alias("snapshot_at"), "landed_at")
    limit = allowed.total_seconds() / 60.0
    return late.select(
        "file_path", "snapshot_at", "landed_at", minutes_between("landed_at", "snapshot_at").alias("minutes_late")
    ).where(F.col("minutes_late") > F.lit(limit))
