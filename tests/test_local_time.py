"""Times collected by a driver outside UTC select the snapshot they came from."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from pricepanel.functions.expressions import instant


@pytest.fixture
def new_york():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    os.environ.pop("TZ")
    if before is not None:
        os.environ["TZ"] = before
    time.tzset()


def test_repeated_hour(spark, new_york):
    # 01:30 local time comes twice on this night.
    stamps = ["2026-11-01 05:30:00", "2026-11-01 06:30:00"]
    times = spark.createDataFrame([(s,) for s in stamps], "text string").select("text", F.col("text").cast("timestamp").alias("at"))
    for text, at in times.collect():
        assert [r.text for r in times.where(F.col("at") == instant(at)).collect()] == [text]
