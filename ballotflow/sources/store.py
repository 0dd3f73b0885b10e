"""Parquet storage: the typed fact table and the published indicator tables.

The fact table and every result table sit in sibling folders under one root
(``<root>/fact``, ``<root>/tabela_final``, ...), so overwriting one never
touches another and reading the fact table never picks up result rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotflow.functions import read_int
from ballotflow.operators import runoff as R
from ballotflow.operators.votes import fact_vote_rows, office_rows
from ballotflow.schema import (
    CHOICE,
    FACT_COLUMNS,
    FACT_COUNT_COLUMNS,
    OFFICE,
    PRESIDENT,
    PUBLISHED_NAMES,
    PUBLISHED_TABLES,
    ROUND,
    SOURCE_FILE,
    STATE,
    VOTES,
)
from ballotflow.sources import archives, csvfiles
from ballotflow.tables import reliable_checkpoint

WRITE_MODES = ("overwrite", "ignore", "errorifexists")


def read_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """A Parquet folder as a DataFrame; a missing folder is an error."""
    return spark.read.parquet(folder)


def file_names(spark: SparkSession, folder: str) -> list[str] | None:
    """Names directly in ``folder``; None if there is no such folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [x.getPath().getName() for x in files.listStatus(path)] if files.exists(path) else None


def _finish_commit(spark: SparkSession, folder: str) -> None:
    """Move the files into place that a write had finished, but not yet moved, when it was stopped.

    Spark moves files only after every task has succeeded, so together with
    those already in place they are the whole dataset.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    root = hadoop.Path(folder)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())

    def move(source, target) -> None:
        for entry in files.listStatus(source):
            to = hadoop.Path(target, entry.getPath().getName())
            if entry.isDirectory() and files.exists(to):
                move(entry.getPath(), to)
            elif not files.rename(entry.getPath(), to):
                raise RuntimeError(f"can't move {entry.getPath().toString()} to {to.toString()}")

    for attempt in files.listStatus(hadoop.Path(root, "_temporary")):
        for task in files.listStatus(attempt.getPath()):
            if task.getPath().getName().startswith("task_"):
                move(task.getPath(), root)
    files.create(hadoop.Path(root, "_SUCCESS"), True).close()


def write_parquet(df: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet with ``overwrite``, ``ignore`` or ``errorifexists``.

    ``ignore`` keeps a dataset that exists. If an earlier write was stopped
    before it moved any file into place, the dataset is written; if it was
    stopped while moving them, the rest is moved.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"write mode must be one of {WRITE_MODES}, not {mode!r}")
    spark = df.sparkSession
    if mode == "ignore" and (names := file_names(spark, folder)) is not None:
        if all(x.startswith(("_", ".")) for x in names):
            mode = "append"
        elif "_temporary" in names and "_SUCCESS" not in names:
            if spark._jsc.hadoopConfiguration().get("mapreduce.fileoutputcommitter.algorithm.version", "1") != "1":
                raise RuntimeError(f"{folder} holds part of a dataset whose write was stopped; write it with mode 'overwrite'")
            _finish_commit(spark, folder)
    df.write.mode(mode).parquet(folder)


def ingest_votes(
    raw_rows: DataFrame, office: int | None = PRESIDENT, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The typed fact table: rows of one office, 14 columns, counts as int.

    ``NR_TURNO`` is canonicalised to the decimal text of its reading ('01'
    becomes '1'; unreadable text is kept as given), so later round filters
    compare text and reach the Parquet scan. Repeated rows are kept.
    ``keep`` names raw columns appended unchanged after the 14.
    """
    rows = office_rows(raw_rows, office)
    out = []
    for c in FACT_COLUMNS:
        if c in FACT_COUNT_COLUMNS:
            out.append(read_int(c).alias(c))
        elif c == ROUND:
            out.append(F.coalesce(read_int(c).cast("string"), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return rows.select(*out, *keep)


# Stored types of the fact table, in column order.
FACT_SCHEMA = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c in FACT_COUNT_COLUMNS else T.StringType())
        for c in FACT_COLUMNS
    ]
)


def write_fact(
    raw_rows: DataFrame,
    folder: str,
    mode: str = "overwrite",
    partition_by: tuple[str, ...] = (),
) -> None:
    """Ingest and write the fact table.

    ``partition_by=("NR_TURNO",)`` lays the table out by round, so a filter
    on the (canonical, text) round reads only that round's files; read such a
    table with :func:`read_fact`, which keeps the round as text and the
    columns in their fact order.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"write mode must be one of {WRITE_MODES}, not {mode!r}")
    writer = ingest_votes(raw_rows).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)


def read_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table with its declared schema, partitioned by round or not."""
    return spark.read.schema(FACT_SCHEMA).parquet(folder).select(*FACT_COLUMNS)


def indicator_tables(fact: DataFrame) -> dict[str, DataFrame]:
    """The eight indicator tables from the fact table, with their published column names.

    All eight select from one shared aggregate (one row per state and
    choice); the caller decides whether to materialise it first.
    """
    pairs = R.runoff_pairs(fact_vote_rows(fact, [STATE]), [STATE])
    return _tables_from_pairs(pairs)


def _published(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).alias(PUBLISHED_NAMES.get(c, c)) for c in df.columns])


def _tables_from_pairs(pairs: DataFrame) -> dict[str, DataFrame]:
    region = [STATE]
    return {
        "candidatos_2t": R.choices_in_round2(pairs),
        "votosUFCandidato1t": _published(R.round1_votes(pairs, region)),
        "votosUFCandidato2t": _published(R.round2_votes(pairs, region)),
        "votospercVotosCandidatoUF1t": _published(R.round1_share(pairs, region)),
        "percVotosCandidatoUF2t": _published(R.round2_share(pairs, region)),
        "difVotosUFCandidato": _published(R.vote_swing(pairs, region)),
        "difPercVotosCandidatoUF": _published(R.share_swing(pairs, region)),
        "tabela_final": _published(R.runoff_report(pairs, region)),
    }


def publish_results(
    spark: SparkSession, raw_rows: DataFrame, root: str, mode: str = "overwrite"
) -> DataFrame:
    """Write the fact table and the eight indicator tables under ``root``; report row counts.

    The fact table is written first and read back, cutting lineage to the raw
    input. The shared per-(state, choice) aggregate is then checkpointed to
    the session's reliable checkpoint folder (it is small), so the eight
    writes neither rescan the fact table nor depend on executor-local cached
    blocks. One write mode applies to all nine datasets.
    """
    root = root.rstrip("/")
    write_parquet(ingest_votes(raw_rows), f"{root}/fact", mode)
    fact = read_parquet(spark, f"{root}/fact")
    pairs = reliable_checkpoint(R.runoff_pairs(fact_vote_rows(fact, [STATE]), [STATE]))
    for name, df in _tables_from_pairs(pairs).items():
        write_parquet(df, f"{root}/{name}", mode)
    return written_counts(spark, root, PUBLISHED_TABLES)


def publish_from_landing(
    spark: SparkSession, landing: DataFrame, folder: str, raw_folder: str, root: str, mode: str = "overwrite"
) -> DataFrame:
    """The whole run, from the archives listed in ``landing`` to the nine datasets under ``root``.

    Members are unpacked to ``raw_folder`` and parsed once; the parsed rows
    are kept there as Parquet, in a folder that Spark's listing skips, and
    both the datasets and the account are made from them.

    Returns one row per archive: ``archive, readable, members, raw_rows,
    fact_rows, votes``, with the members kept, their rows, the rows of the
    fact table among them and these rows' votes. Unreadable archives and
    skipped members are also reported beside the manifest (see
    :func:`ballotflow.sources.archives.stage_landing`). A folder without
    archives gives no rows and nine empty datasets. A rerun after a stop
    unpacks the same bytes again and completes every dataset.
    """
    raw_folder = raw_folder.rstrip("/")
    manifest = archives.stage_landing(spark, landing, folder, raw_folder)
    parsed = csvfiles.csv_scan(spark, raw_folder, manifest, report_folder=f"{raw_folder}/_manifest_headers")
    parsed.write.mode("overwrite").parquet(f"{raw_folder}/_rows")
    rows = read_parquet(spark, f"{raw_folder}/_rows")
    publish_results(spark, rows, root, mode)

    in_fact = F.coalesce(read_int(OFFICE) == PRESIDENT, F.lit(False))
    per_member = rows.groupBy(F.col(SOURCE_FILE).alias("member")).agg(
        F.count("*").alias("raw_rows"), F.count_if(in_fact).alias("fact_rows"),
        F.sum(F.when(in_fact, read_int(VOTES).cast("bigint"))).alias("votes"))
    per_archive = manifest.select("archive", "member").join(per_member, "member", "left").groupBy("archive").agg(
        F.count("*").alias("members"), *(F.sum(c).alias(c) for c in ("raw_rows", "fact_rows", "votes")))
    broken = archives.unreadable_archives(landing, folder).select(F.col("path").alias("archive"), F.lit(False).alias("readable"))
    listed = archives.list_files(landing, folder, "zip").select(F.col("path").alias("archive"))
    return listed.join(broken, "archive", "left").join(per_archive, "archive", "left").select(
        "archive", F.coalesce("readable", F.lit(True)).alias("readable"),
        *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("members", "raw_rows", "fact_rows", "votes")))


def written_counts(spark: SparkSession, root: str, tables) -> DataFrame:
    """``(table, rows)`` for datasets under ``root``, counted from what is stored."""
    rows = [(t, read_parquet(spark, f"{root}/{t}").count()) for t in tables]
    schema = T.StructType(
        [T.StructField("table", T.StringType()), T.StructField("rows", T.LongType())]
    )
    return spark.createDataFrame(rows, schema)


# Datasets loaded for inspection: the fact table and the seven tables that
# follow the finalist list.
LOADED_TABLES = [t for t in PUBLISHED_TABLES if t != "candidatos_2t"]


def load_results(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The published fact and indicator datasets as DataFrames, by folder name."""
    root = root.rstrip("/")
    return {t: read_parquet(spark, f"{root}/{t}") for t in LOADED_TABLES}


def describe_results(spark: SparkSession, root: str) -> DataFrame:
    """``(table, rows, columns)`` for every loaded dataset, column names as stored."""
    loaded = load_results(spark, root)
    rows = [(t, df.count(), list(df.columns)) for t, df in loaded.items()]
    schema = T.StructType(
        [
            T.StructField("table", T.StringType()),
            T.StructField("rows", T.LongType()),
            T.StructField("columns", T.ArrayType(T.StringType())),
        ]
    )
    return spark.createDataFrame(rows, schema)


def report_from_fact(fact: DataFrame) -> DataFrame:
    """The runoff report (snake-case columns) from a stored fact table."""
    pairs = R.runoff_pairs(fact_vote_rows(fact, [STATE]), [STATE])
    return R.runoff_report(pairs, [STATE]).select(STATE, CHOICE, *R.REPORT_COLUMNS)
