"""Near-duplicate vectors through a pivot-permutation index.

A vector is described by its nearest pivots, in order. Vectors that point the
same way see nearly the same pivots first, so candidates are those that share
at least two of them. Every pivot has an inverted list of the vectors near it; a
pair is compared in the list of the first pivot that both share, and linked if
its exact cosine is high enough. Long lists are cut into blocks that are compared
pair by pair of blocks, so no task holds a whole list.

Pivots keep a distance from each other. Otherwise a large group of similar
vectors would hold many pivots that are nearly the same, each member would see
others of them first, and pairs within the group would share too few.

Equal vectors are one entry of the index with a count, however often they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.components import connected_components
from pricepanel.llm.texts import stored
from pricepanel.session import broadcast_if_small

SIMILARITY = 0.9
NEAREST = 6  # pivots that describe a vector
SHARED = 2  # of them, at least, that a candidate pair has in common
MOST_PIVOTS = 4096
CLOSEST_PIVOTS = 0.7  # cosine that two pivots stay below
BLOCK_ROWS = 1_000


def unit_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows that can be compared and their vectors at length 1.

    Null vectors, other widths, zeros and vectors with null or non-finite
    components are left out.
    """
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == width)
    ends = np.cumsum(lengths)
    vectors = values[(ends[rows] - width)[:, None] + np.arange(width)]
    largest = np.abs(vectors).max(axis=1, initial=0)
    good = np.isfinite(largest) & (largest > 0)
    vectors = vectors[good] / largest[good, None]
    return rows[good], vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, seed: int = 23) -> np.ndarray:
    """A sample of the vectors, one row each; about twice the root of their number, so that
    lists and the search for the nearest pivots grow alike. At most ``MOST_PIVOTS``, without
    those that are close to another one."""
    usable = vectors.where(F.size("embedding") > 0)
    widths = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return np.zeros((0, 0))
    n = min(MOST_PIVOTS, max(16, int(2 * widths["count"] ** 0.5)))
    sample = usable.where(F.size("embedding") == widths["width"]).orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(n)
    table = pa.table({"e": pa.array([r["embedding"] for r in sample.select("embedding").collect()], pa.list_(pa.float64()))})
    return _spread_out(unit_vectors(table["e"].combine_chunks(), widths["width"])[1])


def _spread_out(units: np.ndarray) -> np.ndarray:
    """The rows whose cosine with every row kept before them is below ``CLOSEST_PIVOTS``."""
    kept, n = np.zeros_like(units), 0
    for unit in units:
        if (kept[:n] @ unit < CLOSEST_PIVOTS).all():
            kept[n] = unit
            n += 1
    return kept[:n]


def _labels(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over ``linked``, a symmetric matrix."""
    labels = ids.copy()
    while True:
        least = np.where(linked, labels[None, :], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
        least = np.minimum(labels, least)
        if (least == labels).all():
            return labels
        labels = least


def _compare(table: pa.Table, pivot: int, crossed: bool, similarity: float, shared: int) -> tuple[np.ndarray, ...]:
    """Ids with links in one block of a list, their number of links (copies count) and local component."""
    ids = table["vec_id"].to_numpy()
    near = np.stack(table["near"].to_numpy())
    vectors = np.stack(table["unit"].to_numpy())
    has = np.zeros((len(ids), int(near.max()) + 1), np.float32)
    has[np.arange(len(ids))[:, None], near] = 1
    before = has[:, :pivot]
    pairs = (has @ has.T >= shared) & (before @ before.T == 0)
    np.fill_diagonal(pairs, False)
    if crossed:  # pairs within either half belong to other blocks
        half = table["half"].to_numpy()
        pairs &= half[:, None] != half[None, :]
    pairs &= vectors @ vectors.T >= similarity
    links = pairs @ table["copies"].to_numpy()
    kept = links > 0
    return ids[kept], links[kept], _labels(pairs[kept][:, kept], ids[kept])


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY, nearest: int = NEAREST, shared: int = SHARED) -> DataFrame:
    """Link vectors whose cosine is at least ``similarity``.

    Returns one row per row of ``vectors`` (vec_id, embedding): ``vec_id``,
    ``n_links`` (others linked directly), ``component_id`` (the smallest id
    reachable) and ``kept`` (whether it is the row's own). Vectors that can't be
    compared, and rows without an id, link with nothing. Repeated rows link with each
    other; different vectors that share an id each get the links of both.
    """
    # Two 64-bit hashes stand for a vector. They skip nulls, so vectors with nulls get none.
    whole = F.col("vec_id").isNotNull() & ~F.exists("embedding", lambda c: c.isNull())
    rows = vectors.select("vec_id", "embedding", *(F.when(whole, F.xxhash64(F.lit(k), "embedding")).alias(f"hash{k}") for k in (1, 2)))
    hashes = ["hash1", "hash2"]
    distinct = rows.where("hash1 is not null").groupBy(hashes).agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")
    )
    distinct = stored(distinct, "distinct-vectors")
    pivots = choose_pivots(distinct)
    width = pivots.shape[1]
    shared = min(shared, len(pivots))  # a single group may have a single pivot

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, units = unit_vectors(batch.column("embedding"), width)
            if not len(rows):
                continue
            near = np.argsort(-(units @ pivots.T), axis=1, kind="stable")[:, :nearest]
            same = [batch.column(c).take(pa.array(rows)) for c in ("hash1", "hash2", "vec_id", "copies")]
            yield pa.RecordBatch.from_arrays(
                [*same, pa.array(list(near), pa.list_(pa.int32())), pa.array(list(units), pa.list_(pa.float64()))],
                names=["hash1", "hash2", "vec_id", "copies", "near", "unit"],
            )

    if not len(pivots):
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    described = distinct.mapInArrow(describe, "hash1 long, hash2 long, vec_id long, copies long, near array<int>, unit array<double>")
    described = stored(described, "vectors")
    listed = described.drop(*hashes).withColumn("pivot", F.explode("near"))
    sizes = listed.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    mine = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    listed = listed.join(F.broadcast(sizes), "pivot").withColumn("mine", mine)  # a row per pivot, so at most MOST_PIVOTS
    listed = listed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    listed = listed.select(
        "pivot", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), F.col("mine").alias("half"),
        "vec_id", "copies", "near", "unit",
    )

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        pivot, i, j = (k.as_py() for k in key)
        ids, links, labels = _compare(table, pivot, i != j, similarity, shared)
        return pa.table({"vec_id": ids, "links": links, "label": labels})

    found = listed.groupBy("pivot", "i", "j").applyInArrow(compare, "vec_id long, links long, label long")
    found = stored(found, "vector-links")
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("label").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    of_vector = described.select(*hashes, "vec_id", "copies").join(links, "vec_id", "left").join(components, F.col("vec_id") == F.col("node"), "left")
    of_vector = of_vector.select(
        *hashes, (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component")
    )
    component = F.coalesce("component", "vec_id")
    return rows.drop("embedding").join(broadcast_if_small(of_vector.where("n_links > 0")), hashes, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
