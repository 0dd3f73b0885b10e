"""How much text or other bulky data is handed to Python at once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: str = "8m") -> Iterator[None]:
    """Jobs that are planned and run within this context pass rows to Python ``size`` at a time; one larger row goes alone.

    Spark's own default of 64 MB is held several times over by every task.
    """
    before = spark.conf.get(_SETTING)
    spark.conf.set(_SETTING, size)
    try:
        yield
    finally:
        spark.conf.set(_SETTING, before)
