"""A published report kept up to date as further result files are delivered.

Every delivery leaves a version below the publication's folder:

* ``bulletins``: its latest bulletin of each station and round, with the votes
  per choice (about a hundredth of the rows);
* ``files``: the names of its files;
* ``totals``: votes per round, state and choice over all deliveries so far;
* ``report``: the final report made from them, written last.

A new delivery reads these, never an earlier file. If it holds a later
bulletin than the one that counts, the totals are changed by the difference.
A version counts once its report is complete, so a stopped run leaves the
earlier report in place, and running it again completes the version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotflow.functions import read_int, read_time
from ballotflow.operators import runoff as R
from ballotflow.operators.dedup import latest_bulletins
from ballotflow.operators.votes import office_rows
from ballotflow.schema import CHOICE, RECEIVED, ROUND, SOURCE_FILE, STATE, STATION, VOTES
from ballotflow.sources.store import file_names
from ballotflow.tables import broadcast_if_small, reliable_checkpoint

#: File names, or stations of a delivery, that may be broadcast.
MOST_BROADCAST = 500_000


def _versions(spark: SparkSession, root: str) -> list[str]:
    """Folders of the complete versions, oldest first."""
    names = sorted(n for n in file_names(spark, root) or [] if n.isdigit())
    return [f"{root}/{n}" for n in names if "_SUCCESS" in (file_names(spark, f"{root}/{n}/report") or [])]


def _bulletins(rows: DataFrame) -> DataFrame:
    """``station, round, last, choices``: what each station's latest bulletin in ``rows`` adds to the totals."""
    latest = latest_bulletins(office_rows(rows).where(read_int(ROUND).isin(1, 2)), columns=[*STATION, ROUND, CHOICE, RECEIVED, SOURCE_FILE, VOTES])
    choices = latest.groupBy(*STATION, read_int(ROUND).alias("round"), CHOICE).agg(
        F.max(F.struct(read_time(RECEIVED).alias("time"), F.col(SOURCE_FILE).alias("file"))).alias("last"),
        F.sum(read_int(VOTES).cast("bigint")).alias("votes"), F.count(read_int(VOTES)).alias("counted"))
    return choices.groupBy(*STATION, "round").agg(F.max("last").alias("last"), F.collect_list(F.struct(CHOICE, "votes", "counted")).alias("choices"))


def apply_delivery(spark: SparkSession, rows: DataFrame, root: str) -> None:
    """Bring the publication below ``root`` up to date with the raw ``rows`` of further files.

    All rows of a file have to come in one delivery. Files that were applied
    before are passed over. Neither the order of deliveries nor the way files
    are spread over them changes the report.
    """
    root = root.rstrip("/")
    versions = _versions(spark, root)
    if versions:
        known = spark.read.parquet(*(f"{v}/files" for v in versions)).select(F.col(SOURCE_FILE).alias("known")).distinct()
        rows = rows.join(broadcast_if_small(known, MOST_BROADCAST), F.col(SOURCE_FILE).eqNullSafe(F.col("known")), "left_anti")
    files = reliable_checkpoint(rows.select(SOURCE_FILE).distinct())
    if files.isEmpty() and versions:
        return
    number = int(versions[-1].rpartition("/")[2]) + 1 if versions else 0
    folder = f"{root}/{number:08}"
    files.write.mode("overwrite").parquet(f"{folder}/files")
    _bulletins(rows).write.mode("overwrite").parquet(f"{folder}/bulletins")
    new = spark.read.parquet(f"{folder}/bulletins").withColumn("new", F.lit(True))

    keys = [*STATION, "round"]
    both = new
    if versions:
        touched = broadcast_if_small(new.select(*(F.col(c).alias(f"_{c}") for c in keys)), MOST_BROADCAST)
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
        both = new.unionByName(spark.read.parquet(*(f"{v}/bulletins" for v in versions)).join(touched, same, "left_semi").withColumn("new", F.lit(False)))
    station = Window.partitionBy(*keys)
    counts = F.col("last").eqNullSafe(F.max("last").over(station))
    counted = ~F.col("new") & F.col("last").eqNullSafe(F.max(F.when(~F.col("new"), F.col("last"))).over(station))
    changed = both.withColumn("sign", counts.cast("int") - counted.cast("int")).where("sign != 0").select("round", STATE, "sign", F.inline("choices"))
    totals = changed.select("round", STATE, CHOICE, (F.col("sign") * F.coalesce("votes", F.lit(0))).alias("votes"),
                            (F.col("sign") * F.col("counted")).alias("counted"), F.col("sign").cast("long").alias("bulletins"))
    if versions:
        totals = totals.unionByName(spark.read.parquet(f"{versions[-1]}/totals"))
    totals = totals.groupBy("round", STATE, CHOICE).agg(*(F.sum(c).alias(c) for c in ("votes", "counted", "bulletins"))).where("bulletins > 0")
    totals.write.mode("overwrite").parquet(f"{folder}/totals")

    votes = spark.read.parquet(f"{folder}/totals").select("round", STATE, CHOICE, F.when(F.col("counted") > 0, F.col("votes")).alias("votes"))
    R.runoff_report(R.runoff_pairs(votes, [STATE]), [STATE]).write.mode("overwrite").parquet(f"{folder}/report")


def published_report(spark: SparkSession, root: str) -> DataFrame:
    """The report after the last complete delivery."""
    versions = _versions(spark, root.rstrip("/"))
    if not versions:
        raise FileNotFoundError(f"nothing has been published below {root}")
    return spark.read.parquet(f"{versions[-1]}/report")
