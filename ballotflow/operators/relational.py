"""Generic relational steps, parameterised by column names.

The fused runoff plan computes every round-comparison report from one
aggregation. These functions are the individual steps it is made of, for
callers who want to build a report step by step or apply a step to other
columns: projecting and casting the raw columns, filtering an office or a
round, tallying, keeping finalists, attaching a region total, aligning two
rounds, and renaming report columns for publishing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotflow.functions import checked_int, read_int
from ballotflow.schema import CHOICE, FACT_COLUMNS, FACT_COUNT_COLUMNS, OFFICE, PRESIDENT, ROUND, STATE


def project_votes(raw: DataFrame, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """Keep ``columns`` of the raw rows, in that order."""
    return raw.select(*columns)


def cast_counts(df: DataFrame, columns: Sequence[str] = FACT_COUNT_COLUMNS) -> DataFrame:
    """Read ``columns`` as integers (unreadable text becomes null) in one projection."""
    wanted = set(columns)
    return df.select(*[read_int(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def filter_office(raw: DataFrame, office: int | None = PRESIDENT, column: str = OFFICE) -> DataFrame:
    """Rows whose office code reads as ``office``; ``None`` keeps every row."""
    return raw if office is None else raw.where(read_int(column) == F.lit(office))


def filter_round(df: DataFrame, round_: int, column: str = ROUND) -> DataFrame:
    """Rows of one round, by the integer reading of the round column."""
    return df.where(read_int(column) == F.lit(round_))


def distinct_choices(df: DataFrame, columns: Sequence[str] = (CHOICE,)) -> DataFrame:
    """Distinct values of ``columns``; a null is a value of its own."""
    return df.select(*columns).distinct()


def tally(
    df: DataFrame, keys: Sequence[str], measure: str, alias: str, as_int: bool = True
) -> DataFrame:
    """Sum ``measure`` by ``keys`` (nulls skipped, null when none); int narrowing fails on overflow."""
    total = F.sum(F.col(measure).cast("bigint"))
    return df.groupBy(*keys).agg((checked_int(total) if as_int else total).alias(alias))


def keep_finalists(totals: DataFrame, finalists: DataFrame, on: Sequence[str] = (CHOICE,)) -> DataFrame:
    """Left semi join: rows of ``totals`` whose choice is in ``finalists`` (null never matches).

    The finalist set is a handful of names; adaptive execution broadcasts it
    once its size is measured.
    """
    return totals.join(finalists.select(*on).distinct(), list(on), "left_semi")


def attach_region_total(
    totals: DataFrame, measure: str, region: Sequence[str] = (STATE,), alias: str = "total"
) -> DataFrame:
    """Each row with the sum of ``measure`` over its region, for rows whose region is known.

    Equivalent to an inner join with the per-region totals, without the join:
    a window sum over the region.
    """
    nn = F.lit(True)
    for c in region:
        nn = nn & F.col(c).isNotNull()
    w = Window.partitionBy(*region) if region else Window.partitionBy()
    return totals.where(nn).withColumn(alias, F.sum(F.col(measure).cast("bigint")).over(w))


def align_rounds(
    first: DataFrame, second: DataFrame, on: Sequence[str] = (STATE, CHOICE)
) -> DataFrame:
    """Inner join of two per-round tables on their keys (null keys never match)."""
    return first.join(second, list(on), "inner")


def report_columns(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Rename columns by ``names`` (others kept); names may hold spaces, '%', '-' and '.'."""
    return df.select(*[F.col(f"`{c}`").alias(names.get(c, c)) for c in df.columns])
