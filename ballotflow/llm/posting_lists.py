"""Approximate nearest neighbours from balanced posting lists.

1. Centroids are fitted on a bounded sample by halving it across its longest
   extent until every part is small, so lists hold near equal numbers of rows.
2. Every row goes to the list of its nearest centroid, and a row near a
   boundary to the lists of a few further ones that are hardly farther.
3. The lists that a query has to read are found by a walk over a graph of
   neighbouring centroids, held in memory. It reads those whose distance is
   within a ratio of the nearest one's.
4. The ratio is set by recall: true neighbours of some queries are found by
   brute force, and the ratio is as large as it takes to reach the wanted
   share of them.

Long lists are cut into pieces, so no task depends on how many rows are alike.
Distances of the rows read are exact, in double precision.

Vectors that are null, zero or hold a null or non-finite component take no
part, nor do those whose length isn't the most common one. Rows without an id
take no part; rows that repeat an id are one candidate, as near as the nearest
of them. A query never meets rows of its own id, and ties go to the smaller id.
An empty table gives no rows; a query has fewer rows if there are fewer candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotflow.tables import read_table, reliable_checkpoint

#: Rows of a list, on average, as long as there are no more lists than the sample allows.
LIST_ROWS = 512
#: Numbers in the sample that centroids are fitted on, and sampled rows per list.
SAMPLE_VALUES = 1 << 22
SAMPLE_PER_LIST = 16
#: A row also joins lists whose centroid is at most this much farther than its nearest one.
BOUNDARY = 1.03
MOST_LISTS = 4
#: Neighbours of each centroid in the graph.
DEGREE = 16
#: Rows of a list that one task holds at once.
PIECE_ROWS = 8_192
#: Queries whose true neighbours set the ratio, and the share of them that has to be found.
TRIAL_QUERIES = 256
RECALL = 0.96


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``, up to rounding."""
    return np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0)


class Centroids:
    """The lists' centroids with a graph of neighbours, searched from a few of them on."""

    def __init__(self, sample: np.ndarray, lists: int) -> None:
        parts = [(sample, lists)]
        means = []
        draw = np.random.default_rng(11)
        while parts:
            rows, count = parts.pop()
            if count == 1:
                means.append(rows.mean(axis=0))
                continue
            centred, axis = rows - rows.mean(axis=0), draw.standard_normal(rows.shape[1])
            for _ in range(4):
                axis = centred.T @ (centred @ axis)
                axis /= max(np.linalg.norm(axis), 1e-300)
            order = np.argsort(centred @ axis, kind="stable")
            middle = len(rows) * (count // 2) // count
            parts += [(rows[order[:middle]], count // 2), (rows[order[middle:]], count - count // 2)]
        self.points = np.unique(means, axis=0)
        count = len(self.points)
        self.neighbours = np.empty((count, min(DEGREE, count)), np.int64)
        for i in range(0, count, 1024):
            apart = _distances(self.points[i:i + 1024], self.points)
            self.neighbours[i:i + 1024] = np.argpartition(apart, self.neighbours.shape[1] - 1, axis=1)[:, :self.neighbours.shape[1]]
        self.entries = np.arange(0, count, max(1, int(count**0.5)))
        #: Distances below half of a row's usual one to its centroid make no difference.
        self.least = 0.0
        _, _, nearest = self.near(sample[:1024], 1.0)
        self.least = float(nearest.mean()) / 2

    def near(self, rows: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``row, list, distance`` for all lists within ``ratio`` of each row's nearest one."""
        count, width = self.points.shape
        step = max(1, SAMPLE_VALUES // (count * width))
        found = []
        for first in range(0, len(rows), step):
            own = rows[first:first + step]
            known = np.full((len(own), count), np.inf)
            known[:, self.entries] = np.sqrt(_distances(own, self.points[self.entries]))
            opened = np.zeros(known.shape, dtype=bool)
            while True:
                limit = np.maximum(known.min(axis=1), self.least)[:, None] * ratio
                row, node = np.nonzero((known <= limit) & ~opened)
                if not len(row):
                    break
                opened[row, node] = True
                reached = np.unique((row[:, None] * count + self.neighbours[node]).reshape(-1))
                row, node = np.divmod(reached[np.isinf(known.reshape(-1)[reached])], count)
                known[row, node] = np.sqrt(((own[row] - self.points[node]) ** 2).sum(axis=1))
            row, node = np.nonzero(opened & (known <= limit))
            found.append((row + first, node, known[row, node]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _places(row: np.ndarray, by: np.ndarray) -> np.ndarray:
    """The place of each entry among those of its row, by ascending ``by``."""
    order = np.lexsort((by, row))
    out = np.empty(len(row), np.int64)
    out[order] = np.arange(len(row)) - np.searchsorted(row[order], row[order])
    return out


def _assign(centroids, ratio: float, most: int | None):
    """Each row with the lists within ``ratio``, at most the nearest ``most``."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1024):
                part = batch.slice(first, 1024)
                row, node, distance = centroids.value.near(_matrix(part.column("vector")), ratio)
                if most:
                    keep = _places(row, distance) < most
                    row, node = row[keep], node[keep]
                for start in range(0, len(row), 4096):
                    taken = part.take(pa.array(row[start:start + 4096]))
                    yield pa.RecordBatch.from_arrays([pa.array(node[start:start + 4096]), *taken.columns], ["list", *taken.schema.names])

    return assign


def _trial(queries, centroids, k: int):
    """Per task and trial query, the nearest rows and the ratio at which the query reads their list."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = queries.value
        model = centroids.value
        to_lists = np.sqrt(_distances(vectors, model.points))
        to_lists /= np.maximum(to_lists.min(axis=1, keepdims=True), model.least)
        most = k * MOST_LISTS
        for batch in batches:
            apart = _distances(vectors, _matrix(batch.column("vector")))
            own = batch.column("id").to_numpy()
            apart[ids[:, None] == own] = np.inf
            near = np.argpartition(apart, most, axis=1)[:, :most] if len(own) > most else np.broadcast_to(np.arange(len(own)), apart.shape)
            query = np.repeat(np.arange(len(ids)), near.shape[1])
            row = near.reshape(-1)
            query, row = (x[np.isfinite(apart[query, row])] for x in (query, row))
            lists = batch.column("list").to_numpy()[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[query]), pa.array(own[row]), pa.array(apart[query, row]), pa.array(to_lists[query, lists])], ["query_id", "id", "distance", "ratio"])

    return find


def _without_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows by ascending id, only the first ``k + 1`` of those with equal vectors: no query can need more."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], np.ascontiguousarray(vectors[order]) + 0.0
    same = np.unique(vectors.view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1]))).reshape(-1), return_inverse=True)[1]
    order = np.lexsort((ids, same))
    repeated = np.zeros(len(ids), dtype=bool)
    repeated[order[1:]] = (ids[order[1:]] == ids[order[:-1]]) & (same[order[1:]] == same[order[:-1]])
    ids, vectors, same = ids[~repeated], vectors[~repeated], same[~repeated]
    keep = _places(same, ids) <= k
    return ids[keep], vectors[keep]


def _nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query, id, distance`` of the nearest ``k`` rows, by exact distance."""
    about = _distances(queries, vectors)
    about[query_ids[:, None] == ids] = np.inf
    limit = np.partition(about, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
    slack = 1e-12 * ((queries**2).sum(axis=1) + (vectors**2).sum(axis=1).max())
    query, row = np.nonzero((about <= (limit + slack)[:, None]) & np.isfinite(about))
    exact = np.sqrt(((queries[query] - vectors[row]) ** 2).sum(axis=1))
    order = np.lexsort((ids[row], exact, query))
    query, row, exact = query[order], row[order], exact[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query_ids[query[keep]], ids[row[keep]], exact[keep]


def _search(k: int):
    """From rows sorted by list, piece and kind: each piece's rows, then the queries that read it."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, waiting, held = None, [], None
        for batch in batches:
            lists, pieces, asked = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("list", "piece", "asked"))
            ids, vectors = batch.column("id").to_numpy(), _matrix(batch.column("vector"))
            change = np.flatnonzero((np.diff(lists) != 0) | (np.diff(pieces) != 0) | (np.diff(asked.astype(np.int8)) != 0)) + 1
            for start, end in zip([0, *change], [*change, len(ids)], strict=True):
                if start == end:
                    continue
                if place != (lists[start], pieces[start]):
                    place, waiting, held = (lists[start], pieces[start]), [], None
                if not asked[start]:
                    waiting.append((ids[start:end], vectors[start:end]))
                    continue
                if waiting:
                    held = _without_copies(*(np.concatenate(x) for x in zip(*waiting, strict=True)), k)
                    waiting = []
                for first in range(start, end if held else start, 256):
                    last = min(first + 256, end)
                    found = _nearest(ids[first:last], vectors[first:last], *held, k)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    return search


def _usable(df: DataFrame, id: str, vector: str) -> DataFrame:
    rows = df.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"))
    return rows.where("id is not null and size(vector) > 0 and exists(vector, x -> x != 0) "
                      "and forall(vector, x -> x is not null and abs(cast(x as double)) < double('Infinity'))")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, *, k: int = 10, id: str = "vec_id", vector: str = "embedding", recall: float = RECALL,
    list_rows: int = LIST_ROWS, piece_rows: int = PIECE_ROWS,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` nearest rows of ``vectors`` found, and their distance."""
    spark = vectors.sparkSession
    context = spark.sparkContext
    rows, queries = _usable(vectors, id, vector), _usable(queries, id, vector)
    common = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == common.length)
    queries = queries.where(F.size("vector") == common.length).groupBy("id").agg(F.min("vector").alias("vector"))

    def sampled(df: DataFrame, count: int, of: int) -> tuple[np.ndarray, np.ndarray]:
        """Some ``count`` of ``of`` rows, chosen by a hash of their ids."""
        chosen = df.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) <= min(1.0, count / of) * (1 << 30)).limit(2 * count)
        table = chosen.toArrow().combine_chunks()
        found = table.column("vector").combine_chunks()
        return table.column("id").to_numpy(), _matrix(found) if len(found) else np.zeros((0, common.length))

    most = max(SAMPLE_PER_LIST, SAMPLE_VALUES // common.length)
    _, sample = sampled(rows, most, common.n)
    if not len(sample):
        _, sample = sampled(rows, common.n, common.n)
    lists = max(1, min(common.n // list_rows, len(sample) // SAMPLE_PER_LIST))
    centroids = context.broadcast(Centroids(sample, lists))
    kind = rows.schema["vector"].dataType.simpleString()
    index = reliable_checkpoint(rows.mapInArrow(_assign(centroids, BOUNDARY, MOST_LISTS), f"list long, id long, vector {kind}"))

    trial = context.broadcast(sampled(queries, TRIAL_QUERIES, max(1, queries.count())))
    true = (index.mapInArrow(_trial(trial, centroids, k), "query_id long, id long, distance double, ratio double")
            .groupBy("query_id", "id").agg(F.min("distance").alias("distance"), F.min("ratio").alias("ratio")))
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    ratios = [r.ratio for r in true.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select("ratio").collect()]
    ratio = max(1.0, float(np.quantile(ratios, recall, method="higher"))) * (1 + 1e-9) if ratios else 1.0

    sizes = index.groupBy("list").agg(F.count("*").alias("n"))
    pieces = F.broadcast(sizes.select("list", F.ceil(F.col("n") / piece_rows).alias("pieces")))  # at most one row per centroid
    cut = index.join(pieces, "list").select("list", F.pmod(F.xxhash64("id"), "pieces").alias("piece"), F.lit(False).alias("asked"), "id", "vector")
    asked = queries.mapInArrow(_assign(centroids, ratio, None), f"list long, id long, vector {kind}").join(pieces, "list").select(
        "list", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"), F.lit(True).alias("asked"), "id", "vector")
    found = (cut.unionByName(asked).repartition("list", "piece").sortWithinPartitions("list", "piece", "asked")
             .mapInArrow(_search(k), "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))  # a row may be in several lists
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors found for every vector whose id is divisible by 100."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
