"""Sharding by histogram sort: equal bytes per shard after a single exchange.

Documents are ordered by a hash of their text, then of their id, so equal
texts lie together. Keys that may part two shards are tried many at a time:
each task counts the bytes and rows below every one, the counts are added up,
and the next tries lie closer to where each shard should end. When every
boundary is within tolerance, or no row is left to move, documents go to
their shards in one exchange. Boundaries are also sought within a shard, one
for every so many bytes: the exact row counts below them number its rows in
pieces, so no task has to hold a whole shard, however large it is.

A document counts the UTF-8 bytes of its text, none for null, plus a fixed
overhead. A group of equal texts is split only where a boundary has to fall
into it. Rows that repeat text and id stay in one shard. An empty table gives
no rows; with fewer documents than shards some shards are empty.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ballotflow.tables import read_table, reliable_checkpoint

SHARDS = 40
OVERHEAD = 16
#: Accepted distance of a boundary from its place, as a share of a shard's bytes.
TOLERANCE = 0.002
#: Keys tried at once, shared among the boundaries still sought; each gets at least two.
TRIES = 10_000
#: Bytes of a shard that one task numbers.
PIECE_BYTES = 256 << 20
KEY_END = 1 << 128


def _keys(high: pa.Array, low: pa.Array) -> np.ndarray:
    """Pairs of signed hashes as fixed-length byte strings in the same order."""
    pair = np.stack([np.asarray(x).view(np.uint64) ^ np.uint64(1 << 63) for x in (high, low)], axis=1)
    return np.ascontiguousarray(pair.astype(">u8")).view("S16").ravel()


def _as_keys(values: list[int]) -> np.ndarray:
    return np.array([v.to_bytes(16, "big") for v in values], dtype="S16")


def count_below(sized: DataFrame, tries: list[int]) -> list[tuple[int, int]]:
    """Bytes and rows of ``sized(high, low, size)`` below each of the ascending keys."""
    shared = sized.sparkSession.sparkContext.broadcast(_as_keys(tries))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(tries) + 1
        size, rows = np.zeros(n, np.int64), np.zeros(n, np.int64)
        for batch in batches:
            place = np.searchsorted(shared.value, _keys(batch.column("high"), batch.column("low")), side="right")
            np.add.at(size, place, np.asarray(batch.column("size")))
            rows += np.bincount(place, minlength=n)
        at = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(size[at]), pa.array(rows[at])], ["place", "size", "n"])

    found = sized.mapInArrow(count, "place long, size long, n long").groupBy("place").agg(F.sum("size"), F.sum("n")).collect()
    per_place = np.zeros((len(tries) + 1, 2), np.int64)
    for place, size, n in found:
        per_place[place] = size, n
    return [tuple(x) for x in np.cumsum(per_place, axis=0)[:-1].tolist()]


def find_boundaries(
    sized: DataFrame, shards: int, tolerance: float = TOLERANCE, piece_bytes: int = PIECE_BYTES,
) -> tuple[list[int], dict[int, int]]:
    """The ascending first keys of all shards but the first, and the rows below the first key of every piece."""
    total, n = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    per_shard = max(1, -(-total // (shards * piece_bytes)))
    parts = shards * per_shard
    known = {0: (0, 0), KEY_END - 1: (total, n)}
    around = {k: (0, KEY_END - 1) for k in range(1, parts)}
    done = {}
    while around:
        sought = Counter(around.values())
        tries = set()
        for (low, high), boundaries in sought.items():
            cuts = max(2 * boundaries, TRIES // len(sought)) + 1
            tries.update(low + (high - low) * i // cuts for i in range(1, cuts))
        tries = sorted(tries - known.keys())
        if tries:
            known |= zip(tries, count_below(sized, tries), strict=True)
        keys = sorted(known)
        sizes = np.array([known[k][0] for k in keys])
        for k in list(around):
            wanted = total * k / parts
            at = int(np.clip(np.searchsorted(sizes, wanted, side="right") - 1, 0, len(keys) - 2))
            low, high = keys[at], keys[at + 1]
            best = min((low, high), key=lambda x: abs(known[x][0] - wanted))
            # Where a piece ends within a shard matters little.
            near = abs(known[best][0] - wanted) <= (total / parts / 4 if k % per_shard else tolerance * total / shards)
            if near or known[high][1] - known[low][1] <= 1 or high - low <= 1:
                done[k] = best
                del around[k]
            else:
                around[k] = low, high
    return [done[k * per_shard] for k in range(1, shards)], {0: 0} | {key: known[key][1] for key in done.values()}


def shard_documents(docs: DataFrame, shards: int = SHARDS, *, id: str = "doc_id", text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``shard`` (from 0), ``slot`` (gapless from 0 within it) and ``size``; these replace columns of the same names."""
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + OVERHEAD
    high, low = F.xxhash64(F.col(text)), F.xxhash64(F.col(id))
    sized = reliable_checkpoint(docs.select(high.alias("high"), low.alias("low"), size.alias("size")))
    boundaries, rows_below = find_boundaries(sized, shards)
    starts = sorted(rows_below)
    shard = np.searchsorted(_as_keys(boundaries), _as_keys(starts), side="right") if boundaries else np.zeros(len(starts), int)
    first = {int(s): min(rows_below[b] for b, x in zip(starts, shard, strict=True) if x == s) for s in set(shard.tolist())}
    pieces = _as_keys(starts), shard.astype(np.int32), np.array([rows_below[b] - first[int(s)] for b, s in zip(starts, shard, strict=True)], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.arrow_udf(T.StructType.fromDDL("piece int, shard int, before long"))
    def place(high: pa.Array, low: pa.Array) -> pa.Array:
        starts, shard, before = shared.value
        at = np.maximum(np.searchsorted(starts, _keys(high, low), side="right") - 1, 0)
        return pa.StructArray.from_arrays([pa.array(at.astype(np.int32)), pa.array(shard[at]), pa.array(before[at])], ["piece", "shard", "before"])

    kept = [c for c in docs.columns if c not in ("shard", "slot", "size") and (keep_text or c != text)]
    placed = docs.select(*kept, high.alias("_high"), low.alias("_low"), size.alias("size")).withColumn("_at", place("_high", "_low"))
    placed = placed.select("*", F.col("_at.piece").alias("_piece"), F.col("_at.shard").alias("shard"), F.col("_at.before").alias("_before"))
    number = F.row_number().over(Window.partitionBy("_piece").orderBy("_high", "_low", id))
    return placed.select(*kept, "size", "shard", (F.col("_before") + number - 1).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot among 40 shards of near equal size."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return shard_documents(docs, keep_text=False).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
