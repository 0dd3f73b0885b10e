"""The fused runoff plan.

Every round-comparison report (runoff choices, per-round votes and shares,
swings and the final report) derives from one table built here with a
single aggregation over the vote rows:

1. Group once by ``(*region, choice)``. Conditional sums give each round's
   votes ``v1``/``v2``; the flags ``in1``/``in2`` record whether the round has
   any row for the pair at all, since a null sum does not mean the pair is
   absent.
2. The finalists are the non-null choices with a round-2 row anywhere.
   When the region is a state or the whole electorate, the aggregate holds
   at most a few rows per choice, and a window over the choice sets the flag
   from the aggregate itself: one scan, one extra exchange, no join. For
   finer regions (municipality, zone, station) that window would put every
   region of a choice in one task, so the finalist set is instead read from
   the vote rows by a narrow scan (round, office and choice only, with a
   map-side distinct of a few names) and attached with an equi-join, which
   adaptive execution turns into a broadcast once the set is measured small.
3. Each region's round-1 total covers finalists only (blank and spoiled
   ballots are finalists when they appear in round 2); the round-2 total
   covers every choice. Both are window sums over the region.

The grouping is by region and choice, so map-side partial aggregation
collapses even a region holding a large part of all rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotflow.functions import checked_int, count_change, percent_of, point_change
from ballotflow.schema import CHOICE
from ballotflow.tables import broadcast_if_small, reliable_checkpoint

# Measures of the final report, in order.
REPORT_COLUMNS = [
    "votes_1", "votes_2", "share_1", "share_2", "share_change", "vote_change",
]


# Region columns whose number of distinct values stays bounded as data grows.
MAX_BROADCAST_FINALISTS = 1_000_000  # names; more of them are joined with a shuffle

COARSE_REGIONS = ({"SG_UF"}, set())


def runoff_pairs(
    votes: DataFrame,
    region: Sequence[str],
    choice: str = CHOICE,
    int_sums: bool = True,
    finalists_by: str | None = None,
    race: Sequence[str] = (),
) -> DataFrame:
    """One row per ``(*region, choice)`` with rows in round 1 or 2.

    ``votes`` has columns ``round`` (int), the region columns, ``choice`` and
    ``votes`` (int). Output columns: the keys, ``v1``, ``v2`` (int, or bigint
    when ``int_sums`` is false), ``in1``, ``in2``, ``finalist`` (booleans),
    ``total_1`` and ``total_2`` (the region's share denominators, bigint).
    ``finalists_by`` forces ``"window"`` or ``"join"``; by default the window
    is used for state and national regions and the join for finer ones.
    ``race`` names columns (such as the office) that split the data into
    separate contests: each has its own finalists, and they lead the output
    keys and the region totals.
    """
    race = list(race)
    coarse = set(region) in COARSE_REGIONS
    region = race + list(region)
    r = F.col("round")
    v = F.col("votes")

    def narrow(c):
        return checked_int(c) if int_sums else c

    pairs = (
        votes.where(r.isin(1, 2))
        .groupBy(*region, choice)
        .agg(
            narrow(F.sum(F.when(r == 1, v))).alias("v1"),
            narrow(F.sum(F.when(r == 2, v))).alias("v2"),
            F.max(r == 1).alias("in1"),
            F.max(r == 2).alias("in2"),
        )
    )
    if finalists_by is None:
        finalists_by = "window" if coarse else "join"
    if finalists_by == "window":
        named_in_2 = F.col("in2") & F.col(choice).isNotNull()
        joined = pairs.withColumn(
            "finalist",
            F.col(choice).isNotNull() & F.max(named_in_2).over(Window.partitionBy(*race, choice)),
        )
    else:
        finalists = reliable_checkpoint(
            votes.where((r == 2) & F.col(choice).isNotNull())
            .select(*race, choice)
            .distinct()
            .withColumn("finalist", F.lit(True))
        )
        joined = pairs.join(broadcast_if_small(finalists, MAX_BROADCAST_FINALISTS), on=[*race, choice], how="left").withColumn(
            "finalist", F.coalesce(F.col("finalist"), F.lit(False))
        )
    w = Window.partitionBy(*region) if region else Window.partitionBy()
    return joined.select(
        *region,
        choice,
        "v1",
        "v2",
        "in1",
        "in2",
        "finalist",
        F.sum(F.when(F.col("in1") & F.col("finalist"), F.col("v1").cast("bigint")))
        .over(w)
        .alias("total_1"),
        F.sum(F.when(F.col("in2"), F.col("v2").cast("bigint"))).over(w).alias("total_2"),
    )


def _non_null(cols: Sequence[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def choices_in_round2(pairs: DataFrame, choice: str = CHOICE) -> DataFrame:
    """Distinct choices with a round-2 row, a null choice kept as one row."""
    return pairs.where("in2").select(choice).distinct()


def round1_votes(pairs: DataFrame, region: Sequence[str], choice: str = CHOICE) -> DataFrame:
    """Round-1 votes of finalists (blank and spoiled included); null regions kept."""
    return pairs.where(F.col("in1") & F.col("finalist")).select(
        *region, choice, F.col("v1").alias("votes_1")
    )


def round2_votes(pairs: DataFrame, region: Sequence[str], choice: str = CHOICE) -> DataFrame:
    """Round-2 votes of every choice; null regions and choices kept."""
    return pairs.where("in2").select(*region, choice, F.col("v2").alias("votes_2"))


def round1_share(pairs: DataFrame, region: Sequence[str], choice: str = CHOICE) -> DataFrame:
    """Finalist share of the region's round-1 finalist total."""
    return pairs.where(F.col("in1") & F.col("finalist") & _non_null(region)).select(
        *region, choice, percent_of("v1", "total_1").alias("share_1")
    )


def round2_share(pairs: DataFrame, region: Sequence[str], choice: str = CHOICE) -> DataFrame:
    """Share of the region's round-2 total, a null choice included."""
    return pairs.where(F.col("in2") & _non_null(region)).select(
        *region, choice, percent_of("v2", "total_2").alias("share_2")
    )


def _both_rounds(pairs: DataFrame, region: Sequence[str], choice: str) -> DataFrame:
    return pairs.where(
        F.col("in1") & F.col("in2") & F.col("finalist") & _non_null([*region, choice])
    )


def vote_swing(pairs: DataFrame, region: Sequence[str], choice: str = CHOICE) -> DataFrame:
    """Votes in both rounds and their change, for pairs present in both."""
    return _both_rounds(pairs, region, choice).select(
        *region,
        choice,
        F.col("v1").alias("votes_1"),
        F.col("v2").alias("votes_2"),
        count_change("v1", "v2").alias("vote_change"),
    )


def share_swing(pairs: DataFrame, region: Sequence[str], choice: str = CHOICE) -> DataFrame:
    """Shares in both rounds and their change in points, for pairs present in both."""
    s1 = percent_of("v1", "total_1")
    s2 = percent_of("v2", "total_2")
    return _both_rounds(pairs, region, choice).select(
        *region,
        choice,
        s1.alias("share_1"),
        s2.alias("share_2"),
        point_change(s1, s2).alias("share_change"),
    )


def runoff_report(pairs: DataFrame, region: Sequence[str], choice: str = CHOICE) -> DataFrame:
    """Votes and shares of both rounds with both changes, for pairs present in both."""
    s1 = percent_of("v1", "total_1")
    s2 = percent_of("v2", "total_2")
    return _both_rounds(pairs, region, choice).select(
        *region,
        choice,
        F.col("v1").alias("votes_1"),
        F.col("v2").alias("votes_2"),
        s1.alias("share_1"),
        s2.alias("share_2"),
        point_change(s1, s2).alias("share_change"),
        count_change("v1", "v2").alias("vote_change"),
    )


def region_totals(pairs: DataFrame, region: Sequence[str]) -> DataFrame:
    """Per round and region, the share denominator: ``(NR_TURNO, *region, total_votes)``.

    Round 1 covers the region's finalist pairs, round 2 all its pairs; a
    region appears for a round only when it has such pairs. Null regions are
    kept as regions of their own.
    """
    per_region = pairs.groupBy(*region).agg(
        F.max(F.col("in1") & F.col("finalist")).alias("has_1"),
        F.max("in2").alias("has_2"),
        F.sum(F.when(F.col("in1") & F.col("finalist"), F.col("v1").cast("bigint"))).alias("t1"),
        F.sum(F.when(F.col("in2"), F.col("v2").cast("bigint"))).alias("t2"),
    )
    rounds = F.explode(
        F.array(
            F.struct(F.lit(1).alias("NR_TURNO"), F.col("has_1").alias("has"), F.col("t1").alias("total_votes")),
            F.struct(F.lit(2).alias("NR_TURNO"), F.col("has_2").alias("has"), F.col("t2").alias("total_votes")),
        )
    ).alias("r")
    return (
        per_region.select(*region, rounds)
        .where("r.has")
        .select("r.NR_TURNO", *region, "r.total_votes")
    )
