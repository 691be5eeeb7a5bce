"""JSON files in the landing layout: reading folders of fetched pages and
exporting stored history back as one envelope document per snapshot."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricepanel.schemas import MARKET
from pricepanel.sources.landing import parse_bodies, typed_markets

# Text format of times inside exported documents: ISO, microseconds, no zone (UTC).
EXPORT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Folder ``at=<stamp>`` that carries a snapshot stamp, as in the landing area.
STAMP_FOLDER_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSS'Z'"


def read_landing_folder(spark: SparkSession, root: str, pattern: str = "*.json") -> DataFrame:
    """Every file below ``root`` as a landing row: path (relative to the
    root), arrival time (file modification time) and body."""
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .text(root, wholetext=True)
    )
    return landing_rows(raw, root)


def landing_rows(raw: DataFrame, root: str) -> DataFrame:
    """Landing columns from a whole-text file read (batch or stream): the path
    relative to ``root``, the modification time as arrival time, the body."""
    base = root[len("file:"):] if root.startswith("file:") else root
    base = base.rstrip("/") + "/"
    full = F.col("_metadata.file_path")
    at = F.instr(full, F.lit(base))
    rel = F.when(at > 0, F.expr(f"substring(_metadata.file_path, instr(_metadata.file_path, '{base}') + {len(base)})"))
    return raw.select(
        F.coalesce(rel, full).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def scan_snapshot_json(spark: SparkSession, path: str, mode: str = "keep") -> DataFrame:
    """The envelopes of a folder of JSON files: ``markets`` and ``next`` with the
    declared types, one row per file (only its first document counts), and the
    file's path below the folder.

    ``mode`` says what becomes of a broken file, one without a complete first
    document: ``keep`` it with its text in ``broken_text``, ``drop`` it, or ``stop``
    with an error when it is read.
    """
    if mode not in ("keep", "drop", "stop"):
        raise ValueError(f"mode {mode!r} is not keep, drop or stop")
    files = parse_bodies(read_landing_folder(spark, path))
    broken = F.when(~F.col("parsed"), F.col("body"))
    if mode == "drop":
        files = files.where("parsed")
    elif mode == "stop":
        error = F.raise_error(F.concat(F.lit("broken JSON file "), F.col("file_path")))
        broken = F.when(~F.col("parsed"), error.cast("string"))
        files = files.where(F.col("parsed") | broken.isNotNull())
    markets = typed_markets(F.col("markets")).alias("markets")
    return files.select(markets, F.col("next_cursor").alias("next"), "file_path", broken.alias("broken_text"))


def name_after_stamps(spark: SparkSession, path: str) -> None:
    """Rename the files just written below ``path/at=<stamp>/`` to
    ``markets-<stamp>-<n>.json``, through the file system that holds them."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    for folder in files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(root, "at=*")) or []:
        stamp = unquote(folder.getPath().getName().removeprefix("at="))
        parts = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(folder.getPath(), "part-*"))
        for n, part in enumerate(parts):
            name = spark._jvm.org.apache.hadoop.fs.Path(folder.getPath(), f"markets-{stamp}-{n}.json")
            if not files.rename(part.getPath(), name):
                raise OSError(f"could not rename {part.getPath()} to {name}")


def write_snapshot_json(history: DataFrame, path: str) -> DataFrame:
    """Write one file per snapshot holding one envelope document, named after
    its stamp; returns the snapshot stamps with their market counts.

    Rows are streamed into the document line by line: the first market opens
    the array, later ones follow a comma, and a closing line ends it. All
    lines of a snapshot go to one task and one file, in order, without
    gathering the snapshot into one array in memory.
    """
    market = F.struct(
        *[
            (F.lit(None).cast(f.dataType) if f.name in ("price_unconverted", "created_at") else F.col(f.name)).alias(f.name)
            for f in MARKET.fields
        ]
    )
    as_json = F.to_json(market, {"ignoreNullFields": "false", "timestampFormat": EXPORT_TIME_FORMAT})
    stamp = F.date_format("ingested_at", STAMP_FOLDER_FORMAT)
    rows = history.select(stamp.alias("at"), F.monotonically_increasing_id().alias("_seq"), as_json.alias("j"))
    ordered = Window.partitionBy("at").orderBy("_seq")
    whole = Window.partitionBy("at")
    rn = F.row_number().over(ordered)
    opening = F.when(rn == 1, F.lit('{"markets": [\n')).otherwise(F.lit(",\n"))
    closing = F.when(rn == F.count(F.lit(1)).over(whole), F.lit('\n], "next": null}')).otherwise(F.lit(""))
    (
        rows.select("at", "_seq", F.concat(opening, F.col("j"), closing).alias("value"))
        .sortWithinPartitions("at", "_seq")
        .select("at", "value")
        .write.mode("errorifexists")
        .option("lineSep", "\n")
        .option("maxRecordsPerFile", 0)  # a session default would cut a document in two
        .partitionBy("at")
        .text(path)
    )
    name_after_stamps(history.sparkSession, path)
    return history.groupBy(F.col("ingested_at").alias("snapshot_at")).agg(F.count(F.lit(1)).alias("n_markets"))
