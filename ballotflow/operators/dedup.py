"""Exact-repeat and superseded-bulletin removal.

Finding exact repeats needs every column of every row compared, which done
directly shuffles whole rows. Here a narrow pass first counts a 64-bit
fingerprint of each row (a hash over all columns plus the null mask); only rows whose fingerprint occurs more than once can be repeats, so only
they are shuffled with all their columns and compared exactly. Equal rows
always share a fingerprint, so nothing is missed; a rare collision only adds
a candidate that the exact comparison then keeps apart. When repeats are
few the candidate set is small and is broadcast after its size is checked;
when they are many the candidate rows are shuffle-joined instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotflow.functions import read_int, read_time
from ballotflow.schema import CHOICE, OFFICE, RECEIVED, ROUND, SOURCE_FILE, STATION, VOTES
from ballotflow.tables import broadcast_if_small, reliable_checkpoint

_FP = "_fingerprint"
_GROUP = "_group"


def fingerprint(cols: Sequence[str]) -> Column:
    """A 96-bit row fingerprint: xxhash64 and murmur3 over the values and their null mask."""
    nulls = F.array(*[F.col(c).isNull() for c in cols])
    values = [F.col(c) for c in cols]
    return F.struct(F.xxhash64(*values, nulls).alias("a"), F.hash(*values, nulls).alias("b"))


# Largest fingerprint set broadcast to every task (16 bytes per entry before
# hashing overhead); a larger set is joined with a shuffle instead.
MAX_BROADCAST_FINGERPRINTS = 2_000_000


def repeated_fingerprints(rows: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Fingerprints occurring more than once, materialised in the reliable checkpoint folder."""
    cols = list(cols or rows.columns)
    return reliable_checkpoint(
        rows.select(fingerprint(cols).getField("a").alias(_FP))
        .groupBy(_FP)
        .agg(F.count("*").alias("_n"))
        .where(F.col("_n") > 1)
        .select(_FP)
    )


def _split_by_fingerprint(
    rows: DataFrame, repeated: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """(rows whose fingerprint is not repeated, the others), without the fingerprint column.

    ``repeated`` may be taken from a superset of ``rows`` (a repeat within
    ``rows`` is then a repeat there too); extra candidates only take the
    exact path. The set is counted and broadcast when under
    ``MAX_BROADCAST_FINGERPRINTS``, shuffle-joined otherwise; semi and anti
    joins only ever build from that side.
    """
    cols = rows.columns
    if repeated is None:
        repeated = repeated_fingerprints(rows)
    side = broadcast_if_small(repeated, MAX_BROADCAST_FINGERPRINTS)
    fp = rows.withColumn(_FP, fingerprint(cols).getField("a"))
    unique = fp.join(side, _FP, "left_anti").select(*cols)
    candidates = fp.join(side, _FP, "left_semi").select(*cols)
    return unique, candidates


def exact_copies(rows: DataFrame, min_copies: int = 2) -> DataFrame:
    """Distinct rows occurring at least ``min_copies`` times, with their count in ``copies``.

    Grouping by every column treats two nulls as equal.
    """
    cols = rows.columns
    _, candidates = _split_by_fingerprint(rows)
    return (
        candidates.groupBy(*cols)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") >= min_copies)
    )


def distinct_rows(rows: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """One copy of every distinct row; rows with an unrepeated fingerprint are never shuffled."""
    cols = rows.columns
    unique, candidates = _split_by_fingerprint(rows, repeated)
    return unique.unionByName(candidates.dropDuplicates(cols))


def latest_bulletins(
    rows: DataFrame,
    station: Sequence[str] = tuple(STATION),
    source: str = SOURCE_FILE,
    received: str = RECEIVED,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep, per station, round and office, the rows of the latest received file, one copy each.

    With ``columns`` only these are returned, still once for every row that
    differs in any column; a fingerprint stands for the others, so that they
    are neither shuffled nor sorted.

    The winner of a group is the file of its row with the greatest parsed
    receipt time (an unparsed time counts as earliest), ties going to the
    file name last in code-point order. Exact repeats share their group, so
    winners are picked and repeats removed in one shuffle by group.
    """
    keyed = rows.withColumns({"_round": read_int(ROUND), "_office": read_int(OFFICE), "_time": read_time(received)})
    group = Window.partitionBy(*station, "_round", "_office")
    last = F.max(F.struct(F.col("_time").alias("time"), F.col(source).alias("file"))).over(group)
    if columns is not None:
        own = fingerprint(rows.columns)
        keyed = keyed.select(*dict.fromkeys([*columns, *station, source, "_round", "_office", "_time"]), own.getField("a").alias("_a"), own.getField("b").alias("_b"))
    kept = keyed.withColumn("_last", last).where(F.col("_last.file").eqNullSafe(F.col(source))).drop("_last")
    return kept.distinct().select(*(rows.columns if columns is None else columns))


#: Most touched groups that are broadcast; with more of them, every row is shuffled.
MAX_TOUCHED_GROUPS = 4_000_000


def latest_bulletins_in_place(
    rows: DataFrame,
    station: Sequence[str] = tuple(STATION),
    source: str = SOURCE_FILE,
    received: str = RECEIVED,
    told_by: Sequence[str] = (CHOICE, VOTES),
) -> DataFrame:
    """What :func:`latest_bulletins` gives, for tables in which few groups change.

    A narrow pass first finds the groups (station, round and office) that have
    rows of more than one file, or rows that agree in the group, the file and
    ``told_by``, as exact repeats do. Only these groups are shuffled and
    compared with all their columns; the others are whole and stay where they
    are.
    """
    group = F.xxhash64(*station, read_int(ROUND), read_int(OFFICE)).alias(_GROUP)
    # Two groups may share a hash and are then both compared; none is missed.
    touched = reliable_checkpoint(
        rows.select(group, F.xxhash64(source).alias("_file"), F.xxhash64(source, *told_by).alias(_FP))
        .repartition(_GROUP)
        .groupBy(_GROUP, _FP)
        .agg(F.count("*").alias("_n"), F.min("_file").alias("_first"), F.max("_file").alias("_last"))
        .groupBy(_GROUP)
        .agg(F.max("_n").alias("_n"), F.min("_first").alias("_first"), F.max("_last").alias("_last"))
        .where((F.col("_n") > 1) | (F.col("_first") != F.col("_last")))
        .select(_GROUP)
    )
    if touched.count() > MAX_TOUCHED_GROUPS:
        return latest_bulletins(rows, station, source, received)
    keyed, side = rows.withColumn(_GROUP, group), F.broadcast(touched)
    whole = keyed.join(side, _GROUP, "left_anti").select(*rows.columns)
    changed = keyed.join(side, _GROUP, "left_semi").select(*rows.columns)
    return whole.unionByName(latest_bulletins(changed, station, source, received))
