"""Live tallies of ballot rows arriving as a stream of Parquet files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ballotflow.functions import checked_int, read_time
from ballotflow.operators import runoff as R
from ballotflow.operators.votes import vote_rows
from ballotflow.schema import CHOICE, RECEIVED, ROUND, STATE, STATION
from ballotflow.tables import settings


#: Files count however late they arrive; Spark would pass over those a week older than the newest.
MAX_FILE_AGE = "36500d"


_DIGEST = "_digest"

#: Streams started with these settings keep their state in RocksDB, in bounded memory.
_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def row_digest(cols: Sequence[str]) -> Column:
    """SHA-256 of the columns' texts; null differs from every text, and no text can pass for two."""
    parts = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in cols]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def ballot_stream(spark: SparkSession, folder: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Ballot rows appended to ``folder`` as Parquet files, read as a stream."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _start(df: DataFrame, checkpoint: str, mode: str, sink, trigger: dict | None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return sink(w)


def _overwrite_each_batch(result_folder: str, shape):
    """foreachBatch sink that replaces the result table with ``shape(batch)``.

    In complete mode each batch holds the whole running aggregate, so
    rewriting the result from it is idempotent: a batch replayed after a
    restart writes the same table again.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        shape(batch).write.mode("overwrite").parquet(result_folder)

    return write


def running_tally(stream: DataFrame) -> DataFrame:
    """Streaming sum of presidential votes per round, state and choice (bigint state)."""
    v = vote_rows(stream)
    return v.groupBy(F.col("round").alias(ROUND), STATE, CHOICE).agg(
        F.sum(F.col("votes").cast("bigint")).alias("votes")
    )


def live_tally(
    spark: SparkSession,
    source: str,
    schema,
    checkpoint: str,
    result_folder: str,
    trigger: dict | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``result_folder`` equal to the tally of every row consumed so far."""
    tally = running_tally(ballot_stream(spark, source, schema, files_per_trigger))

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select(ROUND, STATE, CHOICE, checked_int("votes").alias("votes"))

    return _start(
        tally, checkpoint, "complete",
        lambda w: w.foreachBatch(_overwrite_each_batch(result_folder, shape)).start(), trigger,
    )


def live_runoff_report(
    spark: SparkSession,
    source: str,
    schema,
    checkpoint: str,
    result_folder: str,
    trigger: dict | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``result_folder`` equal to the runoff report over every row consumed so far.

    The stream keeps only the per-(round, state, choice) tally as state; each
    batch recomputes the report from that tally with the batch plan, since
    finalists and totals can change with any new row.
    """
    tally = running_tally(ballot_stream(spark, source, schema, files_per_trigger))

    def shape(batch: DataFrame) -> DataFrame:
        rows = batch.select(F.col(ROUND).alias("round"), STATE, CHOICE, "votes")
        pairs = R.runoff_pairs(rows, [STATE])
        return R.runoff_report(pairs, [STATE])

    return _start(
        tally, checkpoint, "complete",
        lambda w: w.foreachBatch(_overwrite_each_batch(result_folder, shape)).start(), trigger,
    )


def hourly_receipts(
    spark: SparkSession,
    source: str,
    schema,
    checkpoint: str,
    result_folder: str,
    trigger: dict | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Rows and distinct stations per state and hour of receipt, late rows included.

    A row counts in its own hour however late it arrives. Each batch counts
    its rows per (state, hour, station) and adds the counts to a log
    partitioned by hour and batch (``<result_folder>_log``); a replayed batch
    overwrites its own partitions, so nothing is counted twice. It then sums
    only the hours it touched from the log and overwrites those hours of the
    result table; read it with :func:`hourly_receipts_table`. The log is all
    that is remembered, so memory doesn't grow with the stations.
    """
    s = ballot_stream(spark, source, schema, files_per_trigger)
    rest = [c for c in STATION if c != STATE]
    rows = s.select(STATE, *rest, read_time(RECEIVED).alias("event_time")).where(
        F.col("event_time").isNotNull() & F.col(STATE).isNotNull()
    )
    log = result_folder.rstrip("/") + "_log"

    def write(batch: DataFrame, epoch_id: int) -> None:
        per_station = batch.groupBy(STATE, F.window("event_time", "1 hour").alias("w"), *rest).agg(F.count("*").alias("rows"))
        changed = per_station.select(
            STATE,
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            *rest,
            "rows",
            F.date_format("w.start", "yyyyMMddHH").alias("hour_key"),
            F.lit(epoch_id).alias("epoch"),
        )
        # An hour's rows go to one task, else every task would write a file for every hour.
        (
            changed.repartition("hour_key").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("hour_key", "epoch")
            .parquet(log)
        )
        logged = spark.read.schema(changed.schema).parquet(log)
        # The hours touched by one batch: a short list of partition values.
        hours = [r.hour_key for r in logged.where(F.col("epoch") == epoch_id).select("hour_key").distinct().collect()]
        if not hours:
            return
        stations = logged.where(F.col("hour_key").isin(hours)).groupBy("hour_key", STATE, "window_start", "window_end", *rest).agg(
            F.sum("rows").alias("rows")
        )
        hourly = stations.groupBy("hour_key", STATE, "window_start", "window_end").agg(
            F.sum("rows").alias("rows"), F.count("*").alias("stations")
        )
        (
            hourly.repartition("hour_key").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("hour_key")
            .parquet(result_folder)
        )

    return _start(rows, checkpoint, "append", lambda w: w.foreachBatch(write).start(), trigger)


def hourly_receipts_table(spark: SparkSession, result_folder: str) -> DataFrame:
    """The hourly receipts result: ``SG_UF, window_start, window_end, rows, stations``."""
    return spark.read.parquet(result_folder).select(STATE, "window_start", "window_end", "rows", "stations")


def distinct_rows(
    spark: SparkSession,
    source: str,
    schema,
    checkpoint: str,
    result_folder: str,
    trigger: dict | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each distinct raw row once to ``result_folder``, however far apart its copies arrive.

    Of every distinct row seen, the state holds the SHA-256 digest of its
    columns, on the executors' disks; the Parquet file sink commits each batch
    with the checkpoint, so output is exactly once.
    """
    s = ballot_stream(spark, source, schema, files_per_trigger)
    with settings(spark, _ON_DISK):
        return _start(
            s.withColumn(_DIGEST, row_digest(s.columns)).dropDuplicates([_DIGEST]).drop(_DIGEST), checkpoint, "append",
            lambda w: w.format("parquet").option("path", result_folder).start(), trigger,
        )
