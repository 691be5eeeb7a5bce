"""Approximate nearest neighbours in a low-dimensional projection.

Multiplying a vector by a matrix of normal random numbers gives a few projected
components. The squared distance of two projections, divided by that of the
vectors, follows a chi-square distribution with as many degrees of freedom. So
neighbours can be taken in order of their projected distance and verified on the
original vectors, until any closer vector would almost surely have come up.

The projections are indexed by a kd-tree, whose leaves are cells of a few thousand
vectors, searched in parallel. A query first searches the cell that it lies in.
Its best distance there, with the chi-square test, tells which other cells can
still hold a closer vector; only those are searched, each up to its own stop.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.llm.texts import stored

PROJECTED = 16  # components; even, so that the chi-square distribution has a closed form
CONFIDENCE = 0.99  # probability that a closer vector has come up before the search stops
CELL_ROWS = 4_096
QUERY_ROWS = 2_048
TREE_SAMPLE = 50_000  # projections that the kd-tree's splits are learned from
MOST_CELLS = 4_096  # beyond that, cells are cut into parts of CELL_ROWS
STEP_ROWS = 256
LARGEST = 1e150  # squares of larger components would overflow


def chi_square_limit(confidence: float = CONFIDENCE, freedom: int = PROJECTED) -> float:
    """The value that a chi-square variable with an even ``freedom`` stays below with that probability."""

    def below(x: float) -> float:
        term, total = 1.0, 1.0
        for i in range(1, freedom // 2):
            term *= x / 2 / i
            total += term
        return 1 - exp(-x / 2) * total

    low, high = 0.0, 1_000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < confidence else (low, middle)
    return high


class Tree:
    """A kd-tree over projections: median splits along the widest dimension."""

    def __init__(self, points: np.ndarray, cells: int):
        self.splits: dict[int, tuple[int, float]] = {}
        self.leaves: dict[int, int] = {}
        todo = [(1, points, cells)]
        while todo:
            node, held, wanted = todo.pop()
            spread = np.ptp(held, axis=0) if len(held) else np.zeros(1)
            axis = int(spread.argmax())
            middle = float(np.median(held[:, axis])) if spread[axis] > 0 else 0.0
            left = held[:, axis] < middle if spread[axis] > 0 else np.zeros(len(held), bool)
            if wanted < 2 or not 0 < left.sum() < len(held):
                self.leaves[node] = len(self.leaves)
                continue
            self.splits[node] = (axis, middle)
            todo += [(2 * node, held[left], wanted // 2), (2 * node + 1, held[~left], wanted - wanted // 2)]

    def cells(self, points: np.ndarray) -> np.ndarray:
        """The number of the cell that each point lies in."""
        found = np.zeros(len(points), np.int32)
        todo = [(1, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if node in self.leaves:
                found[rows] = self.leaves[node]
            else:
                axis, middle = self.splits[node]
                left = points[rows, axis] < middle
                todo += [(2 * node, rows[left]), (2 * node + 1, rows[~left])]
        return found


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))


def _comparable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the vector in double precision, of the rows that can take part."""
    vector = F.col("embedding").cast("array<double>")
    good = F.forall(vector, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False))) & F.exists(vector, lambda c: c != 0)
    return vectors.select("vec_id", vector.alias("vector")).where(good).distinct()


def search_cell(
    points: tuple[np.ndarray, ...], queries: tuple[np.ndarray, ...], k: int, limit: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """The ``k`` nearest points of every query as (query ids, point ids, distances).

    ``points`` are ids, vectors and projections; ``queries`` also have the distance
    below or at which a neighbour counts. Points are verified in order of projected distance.
    """
    ids, vectors, low = points
    for start in range(0, len(queries[0]), 32):
        asked, asked_vectors, asked_low, bound = (q[start : start + 32] for q in queries)
        gaps = np.maximum((asked_low**2).sum(1)[:, None] + (low**2).sum(1) - 2 * asked_low @ low.T, 0)
        order = np.argsort(gaps, axis=1)
        best = np.full((len(asked), k), np.inf)
        who = np.full((len(asked), k), np.iinfo(np.int64).max)
        active = np.arange(len(asked))
        for step in range(0, len(ids), STEP_ROWS):
            reach = np.minimum(best[active, -1], bound[active])
            ahead = order[active, step]
            # Rounding may turn the distance of equal projections into a tiny number.
            slack = 1e-9 * (1 + (asked_low[active] ** 2).sum(1))
            active = active[gaps[active, ahead] <= limit * reach**2 + slack]
            if not len(active):
                break
            near = order[active, step : step + STEP_ROWS]
            found = np.sqrt(((vectors[near] - asked_vectors[active, None]) ** 2).sum(2))
            names = ids[near]
            found[(names == asked[active, None]) | (found > bound[active, None])] = np.inf
            found, names = np.hstack([best[active], found]), np.hstack([who[active], names])
            first = np.lexsort((names, found), axis=1)[:, :k]
            best[active], who[active] = np.take_along_axis(found, first, 1), np.take_along_axis(names, first, 1)
        row, place = np.nonzero(np.isfinite(best))
        yield asked[row], who[row, place], best[row, place]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, confidence: float = CONFIDENCE) -> DataFrame:
    """The ``k`` vectors of ``vectors`` nearest to each of ``queries`` by Euclidean distance.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the exact distance; ties go to the smaller id. A row
    with the query's own id is no neighbour; vectors that share an id count as one,
    as near as the nearest of them. Vectors that are null, empty or zero,
    that hold null, non-finite or huge components, or that have another length than
    most vectors take no part. Repeated rows count once; a query without any other
    vector has no rows.
    """
    result = "query_id long, rank int, vec_id long, score double"
    spark = vectors.sparkSession
    points = _comparable(vectors)
    # Of equal vectors, only the smallest ids can be among the k nearest (one may be the query's own).
    copies = Window.partitionBy("vector").orderBy("vec_id")
    widths = points.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return spark.createDataFrame([], result)
    width = widths["width"]
    points = points.where(F.size("vector") == width).withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1).drop("_copy")
    points = stored(points, "search-vectors")
    plane = np.random.default_rng(31).normal(size=(width, PROJECTED))
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TREE_SAMPLE).select("vector").toArrow()
    cells = min(MOST_CELLS, -(-points.count() // CELL_ROWS))
    tree = Tree(_matrix(sample["vector"]) @ plane, cells)
    limit = chi_square_limit(confidence)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                low = _matrix(batch["vector"]) @ plane
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["vector"], _lists(low), pa.array(tree.cells(low))], ["vec_id", "vector", "low", "cell"]
                )

    schema = "vec_id long, vector array<double>, low array<double>, cell int"
    indexed = stored(points.mapInArrow(project, schema), "search-index")
    # One row per cell, so at most MOST_CELLS: its bounding box and the parts it is cut into.
    corners = [f(F.col("low")[i]).alias(f"{f.__name__}{i}") for i in range(PROJECTED) for f in (F.min, F.max)]
    boxes = indexed.groupBy("cell").agg(F.count("*").alias("rows"), *corners).toPandas()
    lower, upper = (boxes[[f"{side}{i}" for i in range(PROJECTED)]].to_numpy() for side in ("min", "max"))
    numbers = boxes["cell"].to_numpy()
    parts = spark.createDataFrame([(int(c), -(-int(n) // CELL_ROWS)) for c, n in zip(numbers, boxes["rows"])], "cell int, parts int")
    # Equal vectors share a part.
    indexed = indexed.join(F.broadcast(parts), "cell").withColumn("part", F.pmod(F.xxhash64("vector"), "parts").cast("int")).drop("parts")

    asked = _comparable(queries).where(F.size("vector") == width).mapInArrow(project, schema)
    asked = asked.join(F.broadcast(parts), "cell").withColumn("part", F.pmod(F.xxhash64("vector"), "parts").cast("int")).drop("parts")
    asked = stored(asked.withColumn("bound", F.lit(float("inf"))), "search-queries")

    def search(found: DataFrame) -> DataFrame:
        """Search each query in the ``cell`` and ``part`` it is sent to, at most QUERY_ROWS queries at a time."""
        blocks = found.groupBy("cell", "part").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("blocks"))
        mine = found.join(blocks, ["cell", "part"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
        every = indexed.join(blocks, ["cell", "part"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

        def run(points: pa.Table, queries: pa.Table) -> pa.Table:
            ids = pa.table({"query_id": [], "vec_id": [], "score": []}, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))
            if not len(points) or not len(queries):
                return ids
            held, sent = ((t["vec_id"].to_numpy(), _matrix(t["vector"]), _matrix(t["low"])) for t in (points, queries))
            rows = list(search_cell(held, (*sent, queries["bound"].to_numpy()), k, limit))
            return pa.table({name: np.concatenate(column) for name, column in zip(ids.column_names, zip(*rows))})

        keys = ["cell", "part", "block"]
        mine = mine.select(*(F.col(c).alias(c) for c in mine.columns))  # both sides hold columns of ``blocks``
        return every.groupBy(*keys).cogroup(mine.groupBy(*keys)).applyInArrow(run, "query_id long, vec_id long, score double")

    home = stored(search(asked), "search-home")
    reached = home.groupBy("query_id").agg(F.count("*").alias("_n"), F.max("score").alias("_worst"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each query to the cells that can hold a vector within its bound."""
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                low, bound = _matrix(part["low"]), part["bound"].to_numpy()
                outside = np.maximum(0, np.maximum(lower - low[:, None], low[:, None] - upper))
                row, cell = np.nonzero((outside**2).sum(2) <= limit * bound[:, None] ** 2)
                taken = part.select(["vec_id", "vector", "low", "bound", "home", "home_part"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(numbers[cell])], [*taken.schema.names, "cell"])

    bound = F.when(F.col("_n") >= k, F.col("_worst")).otherwise(float("inf"))
    further = asked.drop("bound").join(reached, F.col("vec_id") == F.col("query_id"), "left").select(
        "vec_id", "vector", "low", bound.alias("bound"), F.col("cell").alias("home"), F.col("part").alias("home_part")
    )
    further = further.mapInArrow(spread, "vec_id long, vector array<double>, low array<double>, bound double, home int, home_part int, cell int")
    further = further.join(F.broadcast(parts), "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    further = further.where("cell != home or part != home_part").drop("parts", "home", "home_part")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    found = home.union(search(stored(further, "search-further"))).groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
