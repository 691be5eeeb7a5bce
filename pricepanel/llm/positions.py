"""Consecutive row numbers over a whole table, without putting it into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.llm.texts import stored


def with_positions(df: DataFrame, *order: Column | str) -> DataFrame:
    """``df`` with ``position``, counted from 0 in the given order (any order, if none is given).

    Rows are sorted across all tasks and written; then only each task's number
    of rows is summed up. Rows that tie in every given column may swap places.
    """
    rows = df.orderBy(*order) if order else df
    # The upper bits hold the task's number, the lower 33 the row's within it.
    rows = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "positions")
    rows = rows.withColumn("_task", F.shiftright("_row", 33))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = rows.groupBy("_task").agg(F.count("*").alias("_rows"))  # one row per task
    tasks = tasks.select("_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = F.col("_row") - F.shiftleft("_task", 33)
    return rows.join(F.broadcast(tasks), "_task").withColumn("position", F.col("_before") + within).drop("_row", "_task", "_before")
