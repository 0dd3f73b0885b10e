"""Ordering operators: global top-n and per-group leaders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int = 20, rank: str = "rank") -> DataFrame:
    """First ``n`` rows in ``order`` with their position 1..n in column ``rank``.

    ``orderBy().limit()`` plans as a distributed take-ordered (each task keeps
    its own n best rows), so only n rows per task reach the final merge; the
    rank is numbered over those n rows alone.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def leaders(
    totals: DataFrame,
    group: Sequence[str],
    name: str,
    value: str,
) -> DataFrame:
    """Winner and runner-up per group, by ``value`` descending then ``name`` ascending.

    ``totals`` holds one row per (group, name), so the window only orders the
    candidates of one group. Output: the group columns, ``winner``,
    ``winner_votes``, ``runner_up``, ``runner_up_votes`` and ``margin`` (null
    when the group has a single candidate).
    """
    w = Window.partitionBy(*group).orderBy(F.col(value).desc(), F.col(name).asc())
    ranked = totals.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= 2)
    out = ranked.groupBy(*group).agg(
        F.max(F.when(F.col("_pos") == 1, F.col(name))).alias("winner"),
        F.max(F.when(F.col("_pos") == 1, F.col(value))).alias("winner_votes"),
        F.max(F.when(F.col("_pos") == 2, F.col(name))).alias("runner_up"),
        F.max(F.when(F.col("_pos") == 2, F.col(value))).alias("runner_up_votes"),
    )
    return out.withColumn("margin", F.col("winner_votes") - F.col("runner_up_votes"))


def preview(df: DataFrame, order: Sequence[str | Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order``: a stable preview of any table."""
    return df.orderBy(*order).limit(n)
