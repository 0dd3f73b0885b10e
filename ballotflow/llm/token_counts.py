"""Token counts of documents in flat token files that have no index.

The files hold nothing but token ids of fixed width, one document after the
other, each closed by an end id; a document may begin in one file and end in
a later one. Files are cut into ranges of a fixed number of ids, which tasks
read and search for end ids block by block, so files may have any size. What
stands before a range's first end id belongs to a document that is still open
from the ranges before, whose lengths a running sum over one small row per
range adds up.

Files follow each other by path. Ids after the last end id of all are an
unfinished document and are reported as such. Empty files add nothing, and
files without any end id lengthen the document that is open. A file whose
size is no multiple of the id width raises an error. In a store that only
Spark can open, each file is one range and has to be smaller than 2 GB.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotflow.sources import zipmembers
from ballotflow.tables import broadcast_if_small, qualified, reliable_checkpoint

#: Ids searched at once.
BLOCK_IDS = 1 << 20
#: Ids in a range.
RANGE_IDS = 1 << 23
#: Tasks that the ranges are dealt to at most.
MOST_TASKS = 10_000
#: Ranges whose running sums may be broadcast (some 200 bytes each); beyond it the join shuffles.
BROADCAST_RANGES = 100_000


def end_positions(ids: np.ndarray, end_id: int, block: int = BLOCK_IDS) -> np.ndarray:
    """Positions of ``end_id``, searched block by block."""
    found = [np.flatnonzero(ids[at:at + block] == end_id) + at for at in range(0, len(ids), block)]
    return np.concatenate([np.zeros(0, np.int64), *found])


def _range_ends(path: str, first: int, size: int, end_id: int, id_bytes: int) -> np.ndarray:
    """Positions of ``end_id`` in the ``size`` bytes from byte ``first`` of a file, of which one block is held at a time."""
    found = [np.zeros(0, np.int64)]
    with zipmembers.open_object(None, path) as file:
        file.seek(first)
        for at in range(0, size, BLOCK_IDS * id_bytes):
            wanted = min(size - at, BLOCK_IDS * id_bytes)
            data = file.read(wanted)
            if len(data) != wanted:
                raise EOFError(f"{path} ends before byte {first + size}")
            found.append(end_positions(np.frombuffer(data, f"<u{id_bytes}"), end_id) + at // id_bytes)
    return np.concatenate(found)


def _ranges(spark: SparkSession, path: str, glob: str, range_bytes: int) -> DataFrame:
    """``path, first, size, content``: byte ranges of the files; ``content`` is null where tasks open files by path."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    try:
        zipmembers.storage(qualified(path))
    except (OSError, ValueError, NotImplementedError):
        return files.select("path", F.lit(0).cast("long").alias("first"), F.col("length").alias("size"), "content")
    firsts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    ranges = files.select("path", "length", F.explode(firsts).alias("first"))
    ranges = ranges.repartition(max(1, min(ranges.count(), MOST_TASKS)))
    return ranges.select(
        "path", "first", F.least(F.col("length") - F.col("first"), F.lit(range_bytes)).alias("size"), F.lit(None).cast("binary").alias("content"))


def count_document_tokens(spark: SparkSession, path: str, end_id: int, *, id_bytes: int = 2, glob: str = "*.bin", range_ids: int = RANGE_IDS) -> DataFrame:
    """``document, file, start, n_tokens, finished`` for the documents of the files in ``path``.

    ``document`` numbers them from 0 in order, ``file`` is where the document
    ends, ``start`` counts the ids before it, and ``n_tokens`` includes the end id.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, firsts, sizes = (batch.column(x).to_pylist() for x in ("path", "first", "size"))
            for name, first, size, content in zip(names, firsts, sizes, batch.column("content"), strict=True):
                if size % id_bytes:
                    raise ValueError(f"the size of {name} is no multiple of {id_bytes} bytes")
                if content.is_valid:
                    ends = end_positions(np.frombuffer(content.as_buffer(), f"<u{id_bytes}"), end_id) + 1
                else:
                    ends = _range_ends(name, first, size, end_id, id_bytes) + 1
                starts = pa.array(np.concatenate([[0], ends[:-1]])[:len(ends)], pa.int64())
                documents = pa.StructArray.from_arrays([starts, pa.array(ends, pa.int64())], ["start", "end"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name]), pa.array([first], pa.int64()), pa.array([size // id_bytes], pa.int64()),
                     pa.ListArray.from_arrays(pa.array([0, len(ends)], pa.int32()), documents)],
                    ["file", "first", "n_ids", "documents"])

    scanned = reliable_checkpoint(_ranges(spark, path, glob, range_ids * id_bytes).mapInArrow(
        scan, "file string, first long, n_ids long, documents array<struct<start: long, end: long>>"))
    # One small row per range: how many ids and documents came before it, and where the document begins that it finds open.
    order = Window.orderBy("file", "first").rowsBetween(Window.unboundedPreceding, -1)
    summary = scanned.select("file", "first", "n_ids", F.size("documents").alias("n"), F.try_element_at("documents", F.lit(-1)).end.alias("last"))
    before = summary.select("*", *(F.coalesce(F.sum(x).over(order), F.lit(0)).alias(y) for x, y in (("n_ids", "ids_before"), ("n", "documents_before"))))
    before = reliable_checkpoint(
        before.withColumn("open_at", F.coalesce(F.max(F.col("ids_before") + F.col("last")).over(order), F.lit(0))))
    ends = scanned.select("file", "first", "documents").join(
        broadcast_if_small(before.select("file", "first", "ids_before", "documents_before", "open_at"), BROADCAST_RANGES), ["file", "first"]).select(
        "file", "ids_before", "documents_before", "open_at", F.posexplode("documents").alias("place", "at"))
    start = F.when(F.col("place") > 0, F.col("ids_before") + F.col("at.start")).otherwise(F.col("open_at"))
    found = ends.select(
        (F.col("documents_before") + F.col("place")).alias("document"), "file", start.alias("start"),
        (F.col("ids_before") + F.col("at.end") - start).alias("n_tokens"), F.lit(True).alias("finished"))
    everything = before.agg(
        F.sum("n").alias("document"), F.max("file").alias("file"), F.coalesce(F.max(F.col("ids_before") + F.col("last")), F.lit(0)).alias("start"), F.sum("n_ids").alias("total"))
    unfinished = everything.where("total > start").select("document", "file", "start", (F.col("total") - F.col("start")).alias("n_tokens"), F.lit(False).alias("finished"))
    return found.unionByName(unfinished)
