"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's
virtual finish time is the number of its source's words up to and including
it, divided by the source's target: each queue reaches its target at time 1.
A source whose target exceeds its size passes through its documents again, up
to a limit. All copies are then taken in order of finish time until the total
budget is used up.

Running totals never put a source, or all documents, into one task: documents
are dealt into buckets by the value they are ordered by, the bucket totals are
summed first, and each bucket is then summed on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.llm.texts import WORD, stored

WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
BUCKET_ROWS, LEAST_BUCKETS = 20_000, 256


def running_total(df: DataFrame, keys: list[str], position: Column, order: list[str], value: str, buckets: int) -> DataFrame:
    """``df`` with ``running``: the sum of ``value`` up to each row, in order of
    ``position`` (a number from 0 to 1) and then ``order``, for each of ``keys``."""
    dealt = df.withColumn("_bucket", F.least(F.floor(position * buckets), F.lit(buckets - 1)))
    totals = dealt.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *(F.col(k).alias(f"_{k}") for k in keys), F.col("_bucket").alias("_of"),
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"),
    )
    same = F.col("_bucket") == F.col("_of")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = dealt.withColumn("_within", F.sum(value).over(within)).join(totals, same)
    return summed.withColumn("running", F.col("_before") + F.col("_within")).drop(
        "_bucket", "_of", "_before", "_within", *(f"_{k}" for k in keys)
    )


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_passes: int) -> DataFrame:
    """How many words each source contributes.

    ``sizes`` has ``source`` and ``source_size``, one row per source. Sources in
    order of code points, null last, take ``weights`` in turn. Together they get
    ``share`` of all words in proportion to their weights; none gets more than
    ``max_passes`` times its size, and the rest is shared again by weight.
    """
    # A source is held back when its limit per weight is below the level the water
    # reaches; sorted by that ratio, the held-back sources come first.
    every = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("_room", F.col("source").asc_nulls_last())
    up_to = by_room.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(every) - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(max_passes)
    filled = (
        sizes.withColumn("weight", weight)
        .withColumn("_limit", limit.cast("double"))
        .withColumn("_room", F.col("_limit") / F.col("weight"))
        .withColumn("_place", F.row_number().over(by_room))
        .withColumn("_budget", F.sum("source_size").over(whole) * F.lit(float(share)))
        .withColumn("_held", F.sum("_limit").over(up_to) - F.col("_limit"))
        .withColumn("_open", F.sum("weight").over(whole) - F.sum("weight").over(up_to) + F.col("weight"))
        .withColumn("_level", (F.col("_budget") - F.col("_held")) / F.col("_open"))
    )
    # The first source whose room reaches the level sets it for all that follow, also for those with equal room.
    level = F.min(F.when(F.col("_room") >= F.col("_level"), F.struct("_place", "_level"))).over(whole)["_level"]
    return filled.withColumn("_final", level).select(
        "source", "source_size", "weight",
        F.least("_limit", F.coalesce(F.col("weight") * F.col("_final"), F.col("_limit"))).alias("target"),
    )


def mix_plan(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = 1.0,
    max_passes: int = MAX_PASSES,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``source``, ``size`` (words; a null text has none),
    ``source_size``, ``target`` (its source's), ``copies`` (0 to ``max_passes``),
    ``taken`` (words, repeats counted) and ``places`` (where each copy taken stands in
    the mix; they sort by finish time), one row per row of ``docs``. The
    shuffle depends on doc_id and seed alone, so reruns agree. A document
    without words uses no budget and is taken once if its turn comes.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", words.alias("size")), "mix-sizes")
    found = sized.agg(F.count("*").alias("rows"), (F.sum("size") * float(share)).alias("budget")).first()
    buckets, budget = max(LEAST_BUCKETS, found["rows"] // BUCKET_ROWS), found["budget"] or 0.0
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, share, max_passes).withColumnRenamed("source", "_source")

    turn = F.xxhash64("doc_id", F.lit(seed))
    queues = running_total(
        sized.withColumn("turn", turn), ["source"], F.col("turn") / F.lit(2.0**64) + 0.5, ["turn", "doc_id", "size"],
        "size", buckets,
    )
    queues = queues.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    passes = F.sequence(F.lit(0), F.when(F.col("size") > 0, max_passes - 1).otherwise(0))

    def copy(nth: Column) -> Column:
        """Where the nth copy stands in the mix: its finish time, then the shuffled order."""
        finish = F.when(F.col("target") > 0, (nth * F.col("source_size") + F.col("running")) / F.col("target"))
        return F.struct(F.coalesce(finish, F.lit(0.0)).alias("finish"), "turn", "doc_id", nth.alias("nth"))

    # A copy that begins after time 1 can't fit: every queue has spent its target by then.
    begins = lambda nth: nth * F.col("source_size") + F.col("running") - F.col("size")
    passes = F.filter(passes, lambda nth: (F.col("size") == 0) | (begins(nth) < F.col("target")))
    queues = stored(queues.withColumn("places", F.transform(passes, copy)), "mix-queues")

    # The cut: find the stretch of time in which the budget runs out, then the first copy that doesn't fit.
    places = queues.where("size > 0").select("size", F.explode("places").alias("place"))
    stretch = F.floor(F.least(F.col("place.finish"), F.lit(1.0)) * buckets)
    places = places.withColumn("stretch", stretch)
    up_to = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, 0)
    totals = places.groupBy("stretch").agg(F.sum("size").alias("words")).withColumn("end", F.sum("words").over(up_to))
    last = totals.where(F.col("end") > budget).orderBy("stretch").select("stretch", F.col("end") - F.col("words")).first()
    taken = F.size("places")
    if last is not None:
        by_place = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
        fits = places.where(F.col("stretch") == last[0]).withColumn("end", F.sum("size").over(by_place) + last[1])
        cut = fits.where(F.col("end") > budget).agg(F.min("place").alias("cut")).first()["cut"]
        first_out = F.struct(F.lit(cut["finish"]), F.lit(cut["turn"]).cast("long"), F.lit(cut["doc_id"]).cast("long"), F.lit(cut["nth"]))
        taken = F.size(F.filter("places", lambda place: place < first_out))
    return queues.withColumn("copies", taken).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"),
        F.slice("places", F.lit(1), F.col("copies")).alias("places"),  # a document's copies are in order
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix in order of their finish times, each as often as ``mix_plan`` takes it.

    Any stretch of the result is mixed like the whole. Keeps the columns of ``docs``.
    Rows with equal id, source and size are taken equally often.
    """
    most = F.max(F.struct("copies", "places"))["places"]
    plan = mix_plan(docs, **options).groupBy("doc_id", "source", "size").agg(most.alias("places"))
    plan = plan.where(F.size("places") > 0).select(*(F.col(c).alias(f"_mix_{c}") for c in plan.columns))
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    same = F.col("doc_id").eqNullSafe(F.col("_mix_doc_id")) & F.col("source").eqNullSafe(F.col("_mix_source"))
    taken = docs.join(plan, same & (words == F.col("_mix_size"))).select(*docs.columns, F.explode("_mix_places").alias("_mix_place"))
    return taken.orderBy("_mix_place").drop("_mix_place")
