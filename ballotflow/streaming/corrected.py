"""A live tally that takes back the votes of bulletins that are sent again.

A log keeps what each batch brought. Whatever arrives, the file that counts is
chosen anew for the stations that it touches, from their rows in the log, and
only the resulting changes per choice are added to the totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ballotflow.functions import read_int, read_time
from ballotflow.operators.dedup import fingerprint
from ballotflow.operators.votes import office_rows
from ballotflow.schema import CHOICE, RECEIVED, ROUND, SOURCE_FILE, STATE, STATION, VOTES
from ballotflow.streaming.live import ballot_stream
from ballotflow.tables import broadcast_if_small

CHANGES = f"{ROUND} int, {STATE} string, {CHOICE} string, votes long, withdrawn_votes long"
_KEYS = [*STATION, "round"]
#: Stations of a batch that may be broadcast.
MOST_BROADCAST = 500_000


def _changes(known: DataFrame) -> DataFrame:
    """How the ``new`` rows among all rows ``known`` of some stations change the votes of each choice."""
    rows = known.repartition(*_KEYS).groupBy(*_KEYS, "file", "received", "choice", "votes", "a", "b").agg(
        F.count("*").alias("after"), F.count_if(~F.col("new")).alias("before"))
    station, sent = Window.partitionBy(*_KEYS), F.struct("received", "file")
    rows = rows.withColumn("last_after", F.max(sent).over(station)).withColumn("last_before", F.max(F.when(F.col("before") > 0, sent)).over(station))

    def counted(when: str) -> Column:
        """1 for a row of the latest file, whose further copies don't count."""
        return ((F.col(when) > 0) & F.col("file").eqNullSafe(F.col(f"last_{when}.file"))).cast("int")

    gained = counted("after") - counted("before")
    return rows.groupBy(F.col("round").alias(ROUND), STATE, F.col("choice").alias(CHOICE)).agg(
        F.sum(F.col("votes") * gained).alias("votes"),
        F.sum(F.col("votes") * (F.col("after") - F.col("before") - gained)).alias("withdrawn_votes"))


def live_corrected_tally(
    spark: SparkSession, source: str, schema, checkpoint: str, result_folder: str, trigger: dict | None = None, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``result_folder`` equal to the presidential tally in which only the latest bulletins count.

    ``votes`` are those of each station's latest bulletin, exact copies
    counted once; ``withdrawn_votes`` are those of replaced bulletins and of
    surplus copies. Rows may arrive in any order and however late.

    Each batch writes its rows to a log (``<result_folder>_rows``), adds its
    changes to the totals of the batch before and stores both under its own
    number, so a batch that is run again after a stop writes the same totals.
    Each batch reads the log once, so few large batches cost less than many
    small ones. Rows that lack the same part of their station are one station
    here, as in the batch reports.
    """
    rows = ballot_stream(spark, source, schema, files_per_trigger)
    own = fingerprint(schema.fieldNames())
    rows = office_rows(rows).where(read_int(ROUND).isin(1, 2)).select(
        *STATION, read_int(ROUND).alias("round"), F.col(SOURCE_FILE).alias("file"), read_time(RECEIVED).alias("received"),
        F.col(CHOICE).alias("choice"), F.coalesce(read_int(VOTES), F.lit(0)).cast("long").alias("votes"), own.getField("a").alias("a"), own.getField("b").alias("b"))
    log, sums = (f"{result_folder.rstrip('/')}_{x}" for x in ("rows", "totals"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/epoch={epoch_id}")
        logged = spark.read.schema(T.StructType([*batch.schema, T.StructField("epoch", T.LongType())])).parquet(log)
        known = new = logged.where(F.col("epoch") == epoch_id).drop("epoch").withColumn("new", F.lit(True))
        if epoch_id:
            touched = broadcast_if_small(new.select(*(F.col(c).alias(f"_{c}") for c in _KEYS)).distinct(), MOST_BROADCAST)
            same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _KEYS]
            known = new.unionByName(logged.where(F.col("epoch") < epoch_id).drop("epoch").join(touched, same, "left_semi").withColumn("new", F.lit(False)))
        changes = _changes(known)
        if epoch_id:
            changes = changes.unionByName(spark.read.schema(CHANGES).parquet(f"{sums}/{epoch_id - 1}"))
        totals = changes.groupBy(ROUND, STATE, CHOICE).agg(F.sum("votes").alias("votes"), F.sum("withdrawn_votes").alias("withdrawn_votes"))
        totals.write.mode("overwrite").parquet(f"{sums}/{epoch_id}")
        spark.read.schema(CHANGES).parquet(f"{sums}/{epoch_id}").write.mode("overwrite").parquet(result_folder)

    return (rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).foreachBatch(write).start())
