"""Removal of benchmark passages from training documents.

Benchmark texts are cut into windows of consecutive words. Their hashes form
a set that is broadcast in parts of bounded size; one scan per part looks up
every word window of every document, compares the words behind each hit with
the benchmark's own, and marks the words that the passage covers. Documents
whose marked share is large enough count as contaminated and can be removed
whole, or the marked spans can be cut out of the texts.

Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
Null and word-free texts have no windows. An item of fewer words than a
window is one window of its own length. An item without an id still marks
words but is not listed. Repeated items and documents are each judged alike.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotflow.llm import wordscan
from ballotflow.tables import read_table, reliable_checkpoint

WINDOW = 13
#: Benchmark windows broadcast at once (about 200 bytes each); more are handled in further scans.
BROADCAST_WINDOWS = 500_000
#: A document is contaminated when at least one in this many of its words is marked.
HIT_SHARE = 20


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per distinct window and item: length, hash (as a signed long), words, item."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column("item").to_pylist()
            for row, end, data, offsets in wordscan.slices(batch.column("text")):
                found = wordscan.words(data, offsets, wordscan.ALPHANUMERIC)
                hashes = wordscan.word_hashes(found)
                rows = []
                for i in range(end - row):
                    first, last = found.first[i], found.first[i + 1]
                    length = min(window, last - first)
                    if length:
                        runs = wordscan.window_hashes(hashes[first:last], length).view(np.int64)
                        rows += [(length, h, found.text(first + k, length), items[row + i]) for k, h in enumerate(runs.tolist())]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary(), pa.string()), strict=True)],
                        ["length", "hash", "words", "item"],
                    )

    schema = "length int, hash long, words binary, item string"
    return benchmark.mapInArrow(cut, schema).distinct()


class _Lookup:
    """Benchmark windows of one part, by length and hash."""

    def __init__(self, rows: list) -> None:
        by_length = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
        for length, key, words, item in rows:
            by_length[length][key][bytes(words)].add(item)
        self.windows = {n: {k: dict(v) for k, v in x.items()} for n, x in by_length.items()}
        self.hashes = {n: np.sort(np.fromiter(x, np.int64, len(x)).view(np.uint64)) for n, x in self.windows.items()}
        self.seen = {}
        for n, x in self.hashes.items():
            self.seen[n] = np.zeros(1 << 20, dtype=bool)
            self.seen[n][x >> np.uint64(44)] = True

    def hits(self, found: wordscan.Words, hashes: np.ndarray) -> Iterator[tuple[int, int, set]]:
        """Yield (first word, length, items) of every window of the texts that the benchmark holds."""
        for length, known in self.hashes.items():
            runs = wordscan.window_hashes(hashes, length)
            at = np.flatnonzero(self.seen[length][runs >> np.uint64(44)])
            place = np.minimum(np.searchsorted(known, runs[at]), len(known) - 1)
            at = at[known[place] == runs[at]]
            text = np.searchsorted(found.first, at, side="right") - 1
            at = at[at + length <= found.first[text + 1]]
            for i, key in zip(at.tolist(), runs[at].view(np.int64).tolist(), strict=True):
                items = self.windows[length][key].get(found.text(i, length))
                if items is not None:
                    yield i, length, items


def mark_benchmark_words(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id", item_text: str = "text",
    window: int = WINDOW, keep_text: bool = True, broadcast_windows: int = BROADCAST_WINDOWS,
) -> DataFrame:
    """``docs`` with _n_words, _hit_words (ascending positions of marked words) and _items (ids, ascending).

    Names that start with these three replace columns of ``docs`` of the same
    name. ``keep_text=False`` leaves the text column out of the result.
    """
    docs = docs.drop("_n_words", "_hit_words", "_items")
    windows = reliable_checkpoint(benchmark_windows(
        benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).cast("string").alias("text")), window))
    parts = max(1, -(-windows.count() // broadcast_windows))
    added = "_n_words long, _hit_words array<int>, _items array<string>"
    for part in range(parts):
        rows = [tuple(r) for r in windows.where(F.pmod("hash", F.lit(parts)) == part).collect()]
        shared = docs.sparkSession.sparkContext.broadcast(rows)
        last = part == parts - 1
        keep = [c for c in docs.columns if c not in ("_n_words", "_hit_words", "_items") and (keep_text or not last or c != text)]

        def scan(batches: Iterator[pa.RecordBatch], shared=shared, keep=keep, part=part) -> Iterator[pa.RecordBatch]:
            lookup = _Lookup(shared.value)
            for batch in batches:
                counts, marked, named = [], [], []
                for row, end, data, offsets in wordscan.slices(batch.column(text)):
                    found = wordscan.words(data, offsets, wordscan.ALPHANUMERIC)
                    hit = np.zeros(len(found.start), dtype=bool)
                    items = defaultdict(set)
                    for i, length, ids in lookup.hits(found, wordscan.word_hashes(found)):
                        hit[i:i + length] = True
                        items[int(np.searchsorted(found.first, i, side="right")) - 1] |= ids
                    counts += found.counts.tolist()
                    for i in range(end - row):
                        own = np.flatnonzero(hit[found.first[i]:found.first[i + 1]])
                        ids = {x for x in items.get(i, ()) if x is not None}
                        if part:
                            own = np.union1d(own, batch.column("_hit_words")[row + i].as_py())
                            ids |= set(batch.column("_items")[row + i].as_py())
                        marked.append(own.astype(np.int32))
                        named.append(sorted(ids))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in keep), pa.array(counts, pa.int64()), pa.array(marked, pa.list_(pa.int32())),
                     pa.array(named, pa.list_(pa.string()))],
                    [*keep, "_n_words", "_hit_words", "_items"],
                )

        schema = T.StructType([*(docs.schema[c] for c in keep), *T.StructType.fromDDL(added)])
        docs = docs.mapInArrow(scan, schema)
        if not last:
            docs = reliable_checkpoint(docs)
    return docs


def is_contaminated(share: int = HIT_SHARE):
    """Whether at least one in ``share`` words of a marked document is marked."""
    return (F.size("_hit_words") > 0) & (share * F.size("_hit_words") >= F.col("_n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without contaminated documents; the others, null texts included, are unchanged."""
    return mark_benchmark_words(docs, benchmark, **options).where(~is_contaminated()).select(*docs.columns)


def cut_benchmark_spans(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", **options) -> DataFrame:
    """``docs`` with every marked run of words cut out of its text, from its first word to its last."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, hits: pd.Series) -> pd.Series:
        out = []
        for value, own in zip(texts, hits, strict=True):
            if value is not None and len(own):
                data = value.encode()
                found = wordscan.words(np.frombuffer(data, np.uint8), np.array([0, len(data)]), wordscan.ALPHANUMERIC)
                runs = np.split(np.asarray(own), np.flatnonzero(np.diff(own) > 1) + 1)
                kept, at = [], 0
                for run in runs:
                    kept.append(data[at:found.start[run[0]]])
                    at = found.end[run[-1]]
                value = b"".join([*kept, data[at:]]).decode()
            out.append(value)
        return pd.Series(out, dtype=object)

    marked = mark_benchmark_words(docs, benchmark, text=text, **options)
    return marked.withColumn(text, cut(text, "_hit_words")).select(*docs.columns)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, which ones, and whether that contaminates it."""

    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = mark_benchmark_words(docs, read_table(spark, tables_dir, "benchmark"), keep_text=False)
    return marked.select(
        "doc_id",
        F.col("_n_words").alias("n_words"),
        F.size("_hit_words").cast("long").alias("n_hit"),
        F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "_items"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        F.col("_items").alias("items"),
    )
