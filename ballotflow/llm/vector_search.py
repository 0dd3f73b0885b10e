"""Exact top-k search by inner product of whole-number vectors.

The dimensions are cut into a few slices, so each score is a sum of one
partial score per slice. Queries are broadcast in blocks of bounded size and
meet every row in three phases:

1. Each partition lists, per query, the exact scores of the rows that lead in
   some slice. The k-th best of all lists is a cutoff that the true k-th best
   score cannot be below.
2. The cutoff is broadcast. A row whose total reaches it must reach an equal
   share of it in at least one slice; all other rows are passed over.
3. The remaining rows' scores are completed exactly, and the best k per
   partition and then overall are kept, ties to the smaller id.

Components are scaled and rounded down before the product, so all sums are
exact. Vectors that are null, empty or hold a null or non-finite component
take no part; vectors of different length have no product. A query never
meets rows of its own id. Repeated rows each count. Rows without an id take
no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotflow.tables import read_table

SLICES = 2
#: Queries broadcast at once; further ones take further scans.
QUERY_BLOCK = 16_384
#: Queries and rows multiplied at once.
STEP = 1_024


def _codes(column: pa.Array, scale: int) -> np.ndarray:
    """One row of whole-number components per vector; all vectors have the same length."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch], queries: dict, scale: int) -> Iterator[tuple]:
    """Yield (query ids, first query, rows' ids, partial scores by slice) for matching lengths, rows ascending by id."""
    for batch in batches:
        lengths = batch.column("vector").value_lengths().to_numpy()
        for length in np.unique(lengths).tolist():
            if length not in queries:
                continue
            own = batch.filter(pa.array(lengths == length)).sort_by("id")
            ids, codes = own.column("id").to_numpy(), _codes(own.column("vector"), scale)
            query_ids, query_codes = queries[length]
            if length * np.abs(codes).max() * np.abs(query_codes).max() >= 2**53:  # beyond exact doubles
                codes, query_codes = (np.vectorize(int, otypes=[object])(x) for x in (codes, query_codes))
            cuts = np.array_split(np.arange(length), min(SLICES, length))
            for q in range(0, len(query_ids), STEP):
                for r in range(0, len(ids), STEP):
                    part = [query_codes[q:q + STEP, c] @ codes[r:r + STEP, c].T for c in cuts]
                    yield query_ids[q:q + STEP], (length, q), ids[r:r + STEP], part


def _leading_scores(queries, k: int, scale: int):
    """Phase 1: per query and task, the exact scores of up to k rows that lead in a slice."""

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict = {}
        for query_ids, place, ids, part in _blocks(batches, queries.value, scale):
            total = sum(part).astype(np.float64)
            total[query_ids[:, None] == ids] = -np.inf
            chosen = np.zeros(total.shape, dtype=bool)
            for slice_scores in part:
                top = np.argpartition(-slice_scores.astype(np.float64), min(k, len(ids) - 1), axis=1)[:, :k + 1]
                np.put_along_axis(chosen, top, True, axis=1)
            total[~chosen] = -np.inf
            found = np.concatenate([best.get(place, (0, np.full((len(query_ids), k), -np.inf)))[1], total], axis=1)
            best[place] = query_ids, -np.partition(-found, k - 1, axis=1)[:, :k]
        for query_ids, scores in best.values():
            yield pa.RecordBatch.from_arrays([pa.array(query_ids), pa.array(list(np.nextafter(scores, -np.inf)), pa.list_(pa.float64()))], ["query_id", "scores"])

    return lead


def _entries_above(queries, cutoffs, k: int, scale: int):
    """Phases 2 and 3: rows that reach their share of the cutoff in a slice, with complete scores."""

    def above(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_ids, _, ids, part in _blocks(batches, queries.value, scale):
            least = np.array([cutoffs.value.get(q, -np.inf) for q in query_ids.tolist()])[:, None]
            able = np.maximum.reduce(part) * len(part) >= least
            able &= query_ids[:, None] != ids
            at, row = np.nonzero(able)
            score = sum(x[at, row] for x in part)
            keep = score >= least[at, 0]
            at, row, score = at[keep], row[keep], score[keep]
            order = np.lexsort((row, -score, at))  # rows ascend by id, so ties go to the smaller one
            at, row, score = at[order], row[order], score[order]
            rank = np.arange(len(at)) - np.searchsorted(at, at)
            at, row, score = at[rank < k], row[rank < k], score[rank < k]
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids[at]), pa.array(ids[row]), pa.array([int(x) for x in score], pa.int64())], ["query_id", "vec_id", "score"])

    return above


def top_k(
    vectors: DataFrame, queries: DataFrame, *, k: int = 5, id: str = "vec_id", vector: str = "embedding", scale: int = 256,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``vectors`` with the highest product for each query."""

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        return df.where("id is not null and size(vector) > 0 and forall(vector, x -> x is not null and abs(x) < double('Infinity'))")

    vectors, queries = usable(vectors), usable(queries).dropDuplicates(["id"])
    context = vectors.sparkSession.sparkContext
    blocks = max(1, -(-queries.count() // query_block))
    results = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toArrow().combine_chunks()
        lengths = rows.column("vector").combine_chunks().value_lengths().to_numpy() if rows.num_rows else np.zeros(0, int)
        by_length = {}
        for length in np.unique(lengths).tolist():
            own = rows.filter(pa.array(lengths == length))
            by_length[length] = own.column("id").to_numpy(), _codes(own.column("vector").combine_chunks(), scale)
        shared = context.broadcast(by_length)
        lists = vectors.mapInArrow(_leading_scores(shared, k, scale), "query_id long, scores array<double>")
        cutoff = (lists.select("query_id", F.explode("scores").alias("s")).where("s > double('-Infinity')")
                  .withColumn("n", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("s")))).where(F.col("n") == k))
        cutoffs = context.broadcast({r.query_id: r.s for r in cutoff.collect()})
        results.append(vectors.mapInArrow(_entries_above(shared, cutoffs, k, scale), "query_id long, vec_id long, score long"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest product for every vector whose id is divisible by 50."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
