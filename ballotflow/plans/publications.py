"""Differences between two publications of the final report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotflow.schema import CHOICE, PUBLISHED_NAMES, STATE

MEASURES = ["votes_1", "votes_2", "share_1", "share_2"]


def compare_publications(spark: SparkSession, earlier: str, current: str) -> DataFrame:
    """State and choice rows that were added, removed or changed between two publication folders.

    Both are only read. Two nulls do not differ, in keys and in values.
    """
    def side(root: str, suffix: str) -> DataFrame:
        report = spark.read.parquet(f"{root.rstrip('/')}/tabela_final")
        return report.select(
            F.col(STATE).alias(f"{STATE}_{suffix}"), F.col(CHOICE).alias(f"{CHOICE}_{suffix}"), F.lit(True).alias(f"in_{suffix}"),
            *[F.col(f"`{PUBLISHED_NAMES[m]}`").alias(f"{m}_{suffix}") for m in MEASURES])

    same_key = [F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after")) for c in (STATE, CHOICE)]
    both = side(earlier, "before").join(side(current, "after"), same_key, "full")
    differs = F.lit(False)
    for m in MEASURES:
        differs = differs | ~F.col(f"{m}_before").eqNullSafe(F.col(f"{m}_after"))
    change = F.when(F.col("in_before").isNull(), "added").when(F.col("in_after").isNull(), "removed").when(differs, "changed")
    keys = [F.coalesce(f"{c}_after", f"{c}_before").alias(c) for c in (STATE, CHOICE)]
    return both.select(*keys, change.alias("change"), *[f"{m}_{s}" for m in MEASURES for s in ("before", "after")]).where("change is not null")
