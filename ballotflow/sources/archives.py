"""Landing archives: listing, extraction and staging of result CSV members.

The landing zone is read as a ``binaryFile``-shaped DataFrame (``path``,
``modificationTime``, ``length`` and, optionally, ``content``). Archives are
opened on the executors, one task handling many archives in parallel with
the others; members are never collected to the driver.

Extraction takes two passes. The first reads each archive's central
directory only and yields one small record per member. Repeated member
names are resolved on those records (the archive whose path sorts last
wins), so the second pass, which streams member bytes, already knows which
copy to keep: concurrent or retried tasks therefore write identical files.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotflow.sources import zipmembers as Z
from ballotflow.tables import broadcast_if_small, qualified, reliable_checkpoint

# The task-side helpers travel with the tasks, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(Z)

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("readable", T.BooleanType()),
    ]
)

EXTRACTED_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("length", T.LongType()),
        T.StructField("header", T.ArrayType(T.StringType())),
    ]
)

STAGED_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("blank_lines", T.BooleanType()),
    ]
)


def landing_listing(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """The objects directly in ``folder`` without their bytes, and the folder's name as it stands in their paths.

    Tasks open the archives by path, so their size has no limit.
    """
    listing = spark.read.format("binaryFile").load(folder).select("path", "modificationTime", "length")
    return listing.unionByName(hidden_archives(spark, folder)), qualified(folder) + "/"


def hidden_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``path, modificationTime, length`` of the archives whose names begin with ``_`` or ``.``, which Spark's own listing hides."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(qualified(folder))
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path, hadoop.GlobFilter("[_.]*.zip"))
    rows = [(x.getPath().toString(), x.getModificationTime(), x.getLen()) for x in found if x.isFile()]
    return spark.createDataFrame(rows, "path string, modified long, length long").select(
        "path", F.timestamp_millis("modified").alias("modificationTime"), "length")


def _folder(folder: str) -> str:
    return folder if folder.endswith("/") else folder + "/"


def _listed(folder: str, extension: str) -> F.Column:
    """Predicate of :func:`list_files` on a landing listing."""
    folder = _folder(folder)
    rest = F.substring(F.col("path"), len(folder) + 1, 1 << 30)
    cond = F.col("path").startswith(folder) & ~rest.contains("/") & (F.length(rest) > 0)
    cond = cond & (F.col("length") > 0)
    if extension != "*":
        cond = cond & F.col("path").endswith("." + extension)
    return cond


def list_files(
    landing: DataFrame, folder: str, extension: str = "zip", cap: int | None = None
) -> DataFrame:
    """Non-empty objects directly in ``folder`` whose name ends with ``.extension``.

    The match is case-sensitive (``.ZIP`` is not ``zip``); ``'*'`` keeps every
    name. ``cap`` keeps the first n paths in code-point order after
    filtering. No match gives an empty result.
    """
    out = landing.where(_listed(folder, extension)).select("path", "length", "modificationTime")
    if cap is not None:
        out = out.orderBy("path").limit(cap)
    return out


def _archives(landing: DataFrame, folder: str) -> DataFrame:
    """The listed ZIP archives: path, and content when the listing carries the bytes.

    Without a ``content`` column (a ``binaryFile`` listing projected to its
    metadata), tasks open each archive by path and read only what they need.
    """
    cols = ["path", "content"] if "content" in landing.columns else ["path"]
    return landing.where(_listed(folder, "zip")).select(*cols)


def archive_members(landing: DataFrame, folder: str) -> DataFrame:
    """Central-directory records: ``(archive, member, size, readable)``.

    A broken archive gives one record with ``readable`` false and no member;
    a readable archive without members gives none.
    """
    archives = _archives(landing, folder)
    has_content = "content" in archives.columns

    def scan(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                content = row.content if has_content else None
                out.extend(Z.list_members(row.path, content))
            yield pd.DataFrame(out, columns=MEMBER_SCHEMA.fieldNames())

    return archives.mapInPandas(scan, MEMBER_SCHEMA)


def candidate_members(
    landing: DataFrame, folder: str, suffixes: Sequence[str] = (".csv",), members: DataFrame | None = None
) -> DataFrame:
    """Members with a kept suffix and a safe name, in archives that open, before name conflicts.

    ``members`` is the result of :func:`archive_members`, if it is known already.
    """
    suffixes = list(suffixes)
    m = (archive_members(landing, folder) if members is None else members).where("readable")
    safe = ~F.col("member").startswith("/") & ~F.array_contains(F.split("member", "/"), "..")
    kept = F.lit(False)
    for s in suffixes:
        kept = kept | (F.lit(True) if s == "*" else F.col("member").endswith(s))
    return m.where(safe & kept)


def winning_members(
    landing: DataFrame, folder: str, suffixes: Sequence[str] = (".csv",), members: DataFrame | None = None
) -> DataFrame:
    """``(archive, member)`` of the copy kept for each member name: the last archive path wins."""
    c = candidate_members(landing, folder, suffixes, members)
    return c.groupBy("member").agg(F.max("archive").alias("archive")).select("archive", "member")


# Largest number of archives whose winning-member lists are broadcast to the
# extraction tasks; beyond it the lists are shuffle-joined to the archives.
MAX_BROADCAST_ARCHIVES = 1_000_000


def _with_winners(landing: DataFrame, folder: str, suffixes, winners: DataFrame | None = None) -> DataFrame:
    """Archive rows joined to the sorted list of their winning members.

    The per-archive lists are metadata (one short row per archive). They are
    checkpointed, counted and broadcast when under ``MAX_BROADCAST_ARCHIVES``,
    so the archive bytes are streamed to the extraction tasks without a
    shuffle; a larger listing falls back to a shuffle join.
    """
    per_archive = reliable_checkpoint(
        (winning_members(landing, folder, suffixes) if winners is None else winners)
        .groupBy("archive")
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
    )
    side = broadcast_if_small(per_archive, MAX_BROADCAST_ARCHIVES)
    archives = _archives(landing, folder)
    return archives.join(side, archives["path"] == side["archive"], "inner").drop("archive")


def extract_members(
    landing: DataFrame,
    folder: str,
    suffixes: Sequence[str] = (".csv",),
    header_only: bool = False,
) -> DataFrame:
    """Kept members with their bytes and parsed header: ``(archive, member, content, length, header)``.

    ``header_only`` decompresses only the start of each member and leaves
    ``content`` null.
    """
    todo = _with_winners(landing, folder, suffixes)
    has_content = "content" in todo.columns

    def extract(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                content = row.content if has_content else None
                found = Z.read_members(row.path, content, list(row.members), header_only)
                for m, data, size, header in found:
                    out.append((row.path, m, data, size, header))
            yield pd.DataFrame(out, columns=EXTRACTED_SCHEMA.fieldNames())

    return todo.mapInPandas(extract, EXTRACTED_SCHEMA)


def extract_archives(
    landing: DataFrame, folder: str, suffixes: Sequence[str] = (".csv",)
) -> DataFrame:
    """Kept members byte for byte: ``(archive, member, content, length)``."""
    return extract_members(landing, folder, suffixes).drop("header")


def stage_members(
    landing: DataFrame, folder: str, raw_folder: str, suffixes: Sequence[str] = (".csv",), winners: DataFrame | None = None
) -> DataFrame:
    """Copy every kept member to ``<raw_folder>/<member>`` on the executors.

    ``winners`` (``archive, member``) names the members to keep, if they are
    known already.

    A member whose name Spark's file listing hides gets a second copy under a
    visible name, from which it is parsed.

    Returns the staged manifest ``(archive, member, length, header,
    blank_lines)`` as a lazy DataFrame; run exactly one action on it (for instance write or
    checkpoint it), since each action copies the files again. Copies are
    idempotent: the same member always gets the same bytes.
    """
    todo = _with_winners(landing, folder, suffixes, winners)
    has_content = "content" in todo.columns
    raw_folder = qualified(raw_folder)

    def stage(batches):
        fs, base = Z.storage(raw_folder)
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                content = row.content if has_content else None
                for m in row.members:
                    for name in sorted({m, Z.readable_name(m)}):
                        size, header, blank = Z.copy_member(row.path, content, m, fs, f"{base}/{name}")
                    out.append((row.path, m, size, header, blank))
            yield pd.DataFrame(out, columns=STAGED_SCHEMA.fieldNames())

    return todo.mapInPandas(stage, STAGED_SCHEMA)


def stage_landing(
    spark: SparkSession,
    landing: DataFrame,
    folder: str,
    raw_folder: str,
    suffixes: Sequence[str] = (".csv",),
    manifest_folder: str | None = None,
) -> DataFrame:
    """List, extract and copy the landing folder's CSV members to ``raw_folder``.

    The copy runs as one Spark job whose manifest is written as Parquet
    (default ``<raw_folder>/_manifest``, a folder Spark's listing skips), and
    the stored manifest is returned, so later steps never re-run the copy.
    What was left out (unreadable archives, unsafe names, superseded copies)
    is written beside it, to ``<manifest_folder>_skipped``. A rerun after a
    stop rewrites identical bytes.
    """
    manifest_folder = manifest_folder or f"{raw_folder.rstrip('/')}/_manifest"
    stage_members(landing, folder, raw_folder, suffixes).write.mode("overwrite").parquet(
        manifest_folder
    )
    skipped_items(landing, folder, suffixes).write.mode("overwrite").parquet(f"{manifest_folder}_skipped")
    return spark.read.parquet(manifest_folder)


def unsafe_members(landing: DataFrame, folder: str) -> DataFrame:
    """Members of readable archives whose names would write outside the raw folder."""
    m = archive_members(landing, folder).where("readable")
    unsafe = F.col("member").startswith("/") | F.array_contains(F.split("member", "/"), "..")
    return m.where(unsafe).select("archive", "member")


def member_name_conflicts(
    landing: DataFrame, folder: str, suffixes: Sequence[str] = (".csv",)
) -> DataFrame:
    """Member names held by more than one archive, the archives holding them and the winner."""
    c = candidate_members(landing, folder, suffixes)
    g = c.groupBy("member").agg(F.sort_array(F.collect_set("archive")).alias("archives"))
    return g.where(F.size("archives") > 1).select(
        "member", "archives", F.element_at("archives", -1).alias("winner")
    )


def skipped_items(landing: DataFrame, folder: str, suffixes: Sequence[str] = (".csv",)) -> DataFrame:
    """What extraction leaves out, and why: ``(archive, member, reason)``.

    Reasons: ``unreadable archive`` (member null), ``unsafe name`` and
    ``superseded by <archive>`` for a repeated member name whose copy loses.
    """
    members = archive_members(landing, folder)
    unreadable = members.where(~F.col("readable")).select(
        "archive", F.lit(None).cast("string").alias("member"), F.lit("unreadable archive").alias("reason")
    )
    unsafe = unsafe_members(landing, folder).withColumn("reason", F.lit("unsafe name"))
    c = candidate_members(landing, folder, suffixes)
    winners = c.groupBy("member").agg(F.max("archive").alias("winner"))
    superseded = (
        c.join(winners, "member")
        .where(F.col("archive") != F.col("winner"))
        .select("archive", "member", F.concat(F.lit("superseded by "), F.col("winner")).alias("reason"))
    )
    return unreadable.unionByName(unsafe).unionByName(superseded)


def unreadable_archives(landing: DataFrame, folder: str, members: DataFrame | None = None) -> DataFrame:
    """Listed archives that do not open as ZIP files, with their length."""
    bad = (archive_members(landing, folder) if members is None else members).where(~F.col("readable")).select(
        F.col("archive").alias("path")
    )
    listed = list_files(landing, folder, "zip").select("path", "length")
    return listed.join(bad, "path", "left_semi")
