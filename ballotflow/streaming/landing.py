"""Incremental ingestion of archives as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ballotflow.schema import FACT_COLUMNS, SOURCE_FILE
from ballotflow.sources import archives, csvfiles, store
from ballotflow.streaming.live import MAX_FILE_AGE
from ballotflow.tables import qualified, reliable_checkpoint

MEMBER_KEY = "member_file"
ARCHIVE_KEY = "archive_path"

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def landing_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """New objects in the landing folder, read as a ``binaryFile`` stream."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.zip")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(folder)


def ingest_landing(
    spark: SparkSession,
    landing_folder: str,
    work_folder: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Ingest each new archive once into ``<work_folder>/fact``.

    Per batch: the batch's archives are staged to ``<work_folder>/raw``, their
    CSV members parsed and cleaned, and the rows written to the fact table
    partitioned by member file. A member name seen before is replaced only
    when the new copy comes from an archive whose path sorts later, so the
    table ends up holding the winning copy of every member whatever the
    arrival order. Partitions are overwritten dynamically, which makes a batch
    replayed after a restart rewrite the same partitions instead of adding
    duplicates. Every row records its archive, and :func:`landed_fact` keeps
    only rows of each member's winning archive. Archives that are no valid ZIP
    files are listed in ``<work_folder>/unreadable``, one folder per batch.

    The file stream never shows archives whose names begin with ``_`` or ``.``.
    They are listed when the query starts and before each of its batches, and
    those that ``<work_folder>/hidden`` doesn't record yet are ingested as
    batches of their own, numbered from -1 downwards.
    """
    work = work_folder.rstrip("/")
    folder = qualified(landing_folder) + "/"
    stream = landing_stream(spark, landing_folder, files_per_trigger)

    def process(batch: DataFrame, epoch_id: int) -> None:
        ingest_hidden()
        ingest(batch.select("path", "length", "modificationTime", "content"), epoch_id)

    def ingest_hidden() -> None:
        found = archives.hidden_archives(spark, landing_folder)
        if found.isEmpty():
            return
        epoch_id = -1
        if _exists(spark, f"{work}/hidden"):
            done = spark.read.schema("path string, epoch long").parquet(f"{work}/hidden")
            found = found.join(done, "path", "left_anti")
            epoch_id = (done.agg(F.min("epoch")).first()[0] or 0) - 1
        found = reliable_checkpoint(found)
        if not found.isEmpty():
            ingest(found, epoch_id)
            found.select("path").write.mode("overwrite").parquet(f"{work}/hidden/epoch={epoch_id}")

    def ingest(batch: DataFrame, epoch_id: int) -> None:
        # The archives' directories are read once; all that follows goes by this list.
        members = reliable_checkpoint(archives.archive_members(batch, folder))
        archives.unreadable_archives(batch, folder, members).write.mode("overwrite").parquet(f"{work}/unreadable/epoch={epoch_id}")
        winners = archives.winning_members(batch, folder, members=members)
        if _exists(spark, f"{work}/owners"):
            # Every batch before this one is complete; what a stopped run of this one left is overwritten below.
            prior = _owners(spark, work, epoch_id).withColumnRenamed("archive", "prior")
            winners = winners.join(prior, "member", "left").where(
                F.col("prior").isNull() | (F.col("archive") >= F.col("prior"))
            ).drop("prior")
        winners = reliable_checkpoint(winners)
        if winners.isEmpty():
            winners.select("member", "archive").write.mode("overwrite").parquet(f"{work}/owners/epoch={epoch_id}")
            return
        # Stage only the winning members of this batch's archives.
        raw = f"{work}/raw/{epoch_id}"
        manifest_folder = f"{work}/manifests/{epoch_id}"
        archives.stage_members(batch, folder, raw, winners=winners).write.mode("overwrite").parquet(manifest_folder)
        manifest = spark.read.parquet(manifest_folder)
        rows = csvfiles.csv_scan(spark, raw, manifest)
        origin = manifest.select(F.col("member").alias(SOURCE_FILE), F.col("archive").alias(ARCHIVE_KEY))
        fact = (
            store.ingest_votes(rows, keep=(SOURCE_FILE,))
            .join(origin, SOURCE_FILE, "left")
            .withColumnRenamed(SOURCE_FILE, MEMBER_KEY)
        )
        (
            fact.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(MEMBER_KEY)
            .parquet(f"{work}/fact")
        )
        winners.select("member", "archive").write.mode("overwrite").parquet(f"{work}/owners/epoch={epoch_id}")

    ingest_hidden()
    w = stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"availableNow": True})
    )
    return w.foreachBatch(process).start()


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def _owners(spark: SparkSession, work: str, before: int | None = None) -> DataFrame:
    """``member, archive``: the last archive by path to hold each member, over all batches or those before one.

    Before a batch of hidden names, which has a negative number, come all others.

    Each batch writes only its own members, to a folder of its own that later
    batches never change.
    """
    log = spark.read.schema("member string, archive string, epoch long").parquet(f"{work}/owners")
    if before is not None:
        log = log.where(F.col("epoch") < before if before >= 0 else F.col("epoch") != before)
    return log.groupBy("member").agg(F.max("archive").alias("archive"))


def landed_fact(spark: SparkSession, work_folder: str) -> DataFrame:
    """The incrementally ingested fact table, with its 14 columns.

    Rows are kept only when they come from the archive currently recorded as
    the winner of their member name, so a superseded copy never shows, even
    when the winning copy itself yields no rows (a header lacking columns).
    Before any archive with rows has landed the table is empty.
    """
    work = work_folder.rstrip("/")
    if not _exists(spark, f"{work}/fact"):  # nothing with rows has landed yet
        return spark.createDataFrame([], store.FACT_SCHEMA)
    fact = spark.read.parquet(f"{work}/fact")
    owners = _owners(spark, work).select(
        F.col("member").alias(MEMBER_KEY), F.col("archive").alias(ARCHIVE_KEY)
    )
    return fact.join(owners, [MEMBER_KEY, ARCHIVE_KEY], "left_semi").select(*FACT_COLUMNS)
