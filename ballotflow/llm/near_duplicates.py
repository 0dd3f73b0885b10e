"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

A document is the set of its distinct shingles (runs of five words, A-Z
lower-cased, split at ASCII white space). Two documents are linked when the
sets' intersection is at least 80 % of their union, and documents reachable
by links form one component.

How links are found, without comparing all pairs:

1. Documents with equal sets collapse to one set. Shingles that very many
   documents hold are noted on the way, by hashed counters of fixed size.
2. Two sets that are similar enough must share one of their first fifth of
   shingles in any common order. Very frequent shingles come last in it, so
   a passage that many documents share does not bring them together.
3. Sets that share such a shingle form a tile. Bitmap signatures, hashed from
   the shingles, bound each overlap from above by their bit counts.
4. A tile's head is its set that is found in most tiles. Each set is first
   compared with the head that it shares the most shingles with, which joins
   families of copies by one link each, not by all pairs.
5. Only tiles that still hold several components are searched further, in
   bands of similar size: first each set for the one outside its component
   that it may be most similar to, which joins most of what belongs together,
   then for all sets outside its component. Whatever a bound lets pass is
   decided by intersecting the sorted shingle arrays.

A null text or one without words has no shingles and is linked with nothing;
a text of fewer than five words has its word sequence as its only shingle.
Rows that repeat an id are one document. Rows without an id are linked with
nothing. No result depends on the sizes chosen for tiles or counters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotflow.llm import wordscan
from ballotflow.llm.components import connected_components, gathered
from ballotflow.tables import broadcast_if_small, read_table, reliable_checkpoint

SHINGLE = 5
PERCENT = 80
#: Hashed counters that tell very frequent shingles, and how many of them one task may report.
COUNTER_BITS = 20
FREQUENT_PER_TASK = 8192
#: A shared shingle's sets are written in chunks of at least this many.
TILE = 4096
#: Bits of a signature for each shingle, at least; their number is a power of two.
BITS_PER_SHINGLE = 2
#: Bits of the smallest signatures, which have most to gain from more.
LEAST_BITS = 1024
#: Ids that may be broadcast (a few tens of MB); beyond it the join shuffles.
BROADCAST_IDS = 1_000_000
#: Pairs that a task remembers so as not to pass them on again (some 100 bytes each).
REMEMBERED_PAIRS = 100_000


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _set_ids(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set of shingles, independent of order."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(wordscan.mix(shingles + np.uint64(1)))])
    return wordscan.mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def _signatures(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A bitmap per set, one hashed bit for each shingle."""
    width = 1 << np.ceil(np.log2(np.maximum(np.diff(bounds) * BITS_PER_SHINGLE, LEAST_BITS))).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(width)])
    bits = np.zeros(first[-1], dtype=bool)
    owner = np.repeat(np.arange(len(width)), np.diff(bounds))
    bits[first[owner] + (shingles & (width[owner] - 1).astype(np.uint64)).astype(np.int64)] = True
    return pa.Array.from_buffers(pa.binary(), len(width), [
        None, pa.py_buffer((first // 8).astype(np.int32)), pa.py_buffer(np.packbits(bits, bitorder="little"))])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set, then one row with the task's very frequent counters."""
    names = ["id", "text_hash", "n_shingles", "set_id", "signature", "counters", "counts"]
    counted, seen = np.zeros(1 << COUNTER_BITS, np.int64), set()
    for batch in batches:
        sizes, ids, bits = [], [], []
        for _, shingles, bounds in wordscan.shingle_sets(batch.column("text"), SHINGLE):
            own = _set_ids(shingles, bounds)
            new = np.array([x not in seen and not seen.add(x) for x in own.tolist()], dtype=bool)
            np.add.at(counted, _counter(shingles[np.repeat(new, np.diff(bounds))]), 1)
            sizes.append(np.diff(bounds))
            ids.append(own)
            bits.append(_signatures(shingles, bounds))
        if sizes:
            empty = pa.nulls(batch.num_rows, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_hash"), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(ids).view(np.int64)),
                 pa.concat_arrays(bits), empty, empty], names)
    often = np.flatnonzero(counted > 4 * counted.mean() + 16)
    often = often[np.argsort(-counted[often], kind="stable")[:FREQUENT_PER_TASK]]
    yield pa.RecordBatch.from_arrays(
        [*(pa.nulls(1, pa.int64()) for _ in range(4)), pa.nulls(1, pa.binary()),
         pa.array([often], pa.list_(pa.int64())), pa.array([counted[often]], pa.list_(pa.int64()))], names)


def _leading_shingles(frequent, percent: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = np.zeros(1 << COUNTER_BITS, dtype=bool)
        late[frequent.value] = True
        seen = set()
        for batch in batches:
            for _, shingles, bounds in wordscan.shingle_sets(batch.column("text"), SHINGLE):
                ids, sizes = _set_ids(shingles, bounds), np.diff(bounds)
                new = np.array([x not in seen and not seen.add(x) for x in ids.tolist()], dtype=bool) & (sizes > 0)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                # Shingles are ascending within each text, so a stable sort by (text, frequent) keeps the common order.
                order = np.argsort(owner * 2 + late[_counter(shingles)], kind="stable")
                leading = np.arange(len(shingles)) - bounds[:-1][owner] < (sizes - (percent * sizes + 99) // 100 + 1)[owner]
                take = leading & new[owner]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingles[order][take].view(np.int64)), pa.array(ids[owner[take]].view(np.int64))], ["shingle", "set_id"])

    return emit


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by shingle and set: the sets of each shared shingle, chunked where they are very many.

    Every chunk begins with the shingle's first set; `run` names the shingle if it has several chunks.
    """
    names = ["tile", "run", "sets"]
    key, sets, run = np.zeros(0, np.int64), np.zeros(0, np.int64), None

    def chunk(members: np.ndarray, run) -> pa.RecordBatch:
        total = wordscan.mix(members.view(np.uint64)).sum()
        if run is not None:  # the same sets under another shingle are chunks of another run
            total += np.uint64(run % (1 << 64))
        return pa.RecordBatch.from_arrays([
            pa.array([int(wordscan.mix(np.array([total])).view(np.int64)[0])], pa.int64()),
            pa.array([run], pa.int64()), pa.array([members], pa.list_(pa.int64()))], names)

    for batch in batches:
        key = np.concatenate([key, batch.column("shingle").to_numpy()])
        sets = np.concatenate([sets, batch.column("set_id").to_numpy()])
        new = np.ones(len(key), dtype=bool)
        new[1:] = (key[1:] != key[:-1]) | (sets[1:] != sets[:-1])
        key, sets = key[new], sets[new]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        if run is not None and len(first) > 1:
            if first[1] > 1:
                yield chunk(sets[:first[1]], run)
            run = None
            key, sets, first = key[first[1]:], sets[first[1]:], first[1:] - first[1]
        last = first[-1]
        sizes = np.diff(first)
        if (sizes > 1).any():
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(wordscan.mix(sets[:last].view(np.uint64)))])
            tile = wordscan.mix((total[first[1:]] - total[first[:-1]])[sizes > 1]).view(np.int64)
            members = sets[:last][np.repeat(sizes > 1, sizes)]
            offsets = np.concatenate([[0], np.cumsum(sizes[sizes > 1])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(tile), pa.nulls(len(tile), pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(members))], names)
        key, sets = key[last:], sets[last:]
        if len(sets) >= TILE:
            run = int(key[0])
            yield chunk(sets, run)
            key, sets = key[[0]], sets[[0]]  # the run's next rows follow its first set again
    if len(sets) > 1:
        yield chunk(sets, run)


def _shingle_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's set with its shingles in ascending order."""
    for batch in batches:
        for _, shingles, bounds in wordscan.shingle_sets(batch.column("text"), SHINGLE):
            yield pa.RecordBatch.from_arrays(
                [pa.array(_set_ids(shingles, bounds).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))], ["set_id", "shingles"])


def _folded(bits: np.ndarray) -> np.ndarray:
    """Bitmaps of half the width, as if hashed to it."""
    half = bits.shape[-1] // 2
    return bits[..., :half] | bits[..., half:]


def overlap_bound(signature: np.ndarray, sizes: np.ndarray, others: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """An upper bound of each overlap between one set and others, from their bitmaps (uint64 words).

    Every bit that only one bitmap has set stands for at least one shingle
    that the other set lacks.
    """
    only_here = np.bitwise_count(signature & ~others).sum(axis=1, dtype=np.int64)
    only_there = np.bitwise_count(others & ~signature).sum(axis=1, dtype=np.int64)
    return np.minimum(sizes - only_here, other_sizes - only_there)


def _similar(shared: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (sizes - shared)


def _bound_pairs(percent: int):
    """Keep pairs whose overlap can be large enough."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("a_n").to_numpy(), batch.column("b_n").to_numpy()
            most = np.zeros(batch.num_rows, np.int64)
            signatures = zip(batch.column("a_signature").to_pylist(), batch.column("b_signature").to_pylist(), strict=True)
            for i, (x, y) in enumerate(signatures):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                while len(x) != len(y):
                    x, y = (_folded(x), y) if len(x) > len(y) else (x, _folded(y))
                most[i] = overlap_bound(x, n[0][i], y[None], n[1][i])[0]
            keep = pa.array(_similar(most, n[0] + n[1], percent))
            yield batch.select(["a", "b"]).filter(keep)

    return bound


def _size_bands(percent: int):
    """Cut tiles where sizes leave too wide a gap for any link, and keep the parts that hold several components."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = []
            for members in batch.column("members"):
                ids, component, sizes = (np.asarray(members.values.field(k)) for k in ("set_id", "component", "n"))
                order = np.argsort(sizes, kind="stable")
                ids, component, sizes = ids[order], component[order], sizes[order]
                gaps = np.flatnonzero(100 * sizes[:-1] < percent * sizes[1:]) + 1
                for start, end in zip([0, *gaps], [*gaps, len(ids)]):
                    if (component[start:end] != component[start]).any():
                        bands.append(np.sort(ids[start:end]))
            names = [int(wordscan.mix(wordscan.mix(x.view(np.uint64)).sum(keepdims=True)).view(np.int64)[0]) for x in bands]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(bands, pa.list_(pa.int64()))], ["tile", "sets"])

    return cut


def _by_size(members: pa.Scalar, percent: int):
    """A tile's ids, components and sizes by ascending size, and the bounds of each set with the larger ones in its band.

    The bounds come as ``i, start, end, most``: those of set ``i`` with the sets from ``start`` to ``end``.
    """
    ids, component, sizes = (np.asarray(members.values.field(k)) for k in ("set_id", "component", "n"))
    order = np.argsort(sizes, kind="stable")
    ids, component, sizes = ids[order], component[order], sizes[order]
    signatures = members.values.field("signature").take(pa.array(order)).to_pylist()
    width = np.array([len(x) for x in signatures])
    ends = np.searchsorted(sizes, sizes * 100 // percent, side="right")
    edges = [0, *(np.flatnonzero(np.diff(width)) + 1).tolist(), len(ids)]
    bits = [np.frombuffer(b"".join(signatures[x:y]), np.uint64).reshape(y - x, -1) for x, y in zip(edges, edges[1:])]

    def compared() -> Iterator[tuple[int, int, int, np.ndarray]]:
        for k, own in enumerate(bits):
            first, last = edges[k], edges[k + 1]
            # Sizes within a band differ by less than two, so their widths are equal or double.
            wider = _folded(bits[k + 1]) if k + 1 < len(bits) and bits[k + 1].shape[1] == 2 * own.shape[1] else None
            for i in range(first, last):
                parts = [(i + 1, min(ends[i], last), own[i + 1 - first:])]
                if ends[i] > last:
                    parts.append((last, ends[i], wider))
                for start, end, others in parts:
                    yield i, start, end, overlap_bound(own[i - first], sizes[i], others[:end - start], sizes[start:end])

    return ids, component, sizes, compared()


def _new_pairs(a: np.ndarray, b: np.ndarray, emitted: set) -> Iterator[pa.RecordBatch]:
    """The pairs that are not among ``emitted``, the names of those that a task has already passed on."""
    pair = np.sort(np.stack([a, b]), axis=0)
    names = wordscan.window_hashes(pair.T.reshape(-1).view(np.uint64), 2)[::2].tolist()
    new = [k for k, x in enumerate(names) if x not in emitted]
    emitted.update(names)
    if len(emitted) > REMEMBERED_PAIRS:
        emitted.clear()
    if new:
        yield pa.RecordBatch.from_arrays([pa.array(pair[0][new]), pa.array(pair[1][new])], ["a", "b"])


def _nearest_outside(percent: int):
    """For each set of a tile, the one of another component with the highest bound, if that is high enough."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        emitted = set()
        for batch in batches:
            for members in batch.column("members"):
                ids, component, sizes, compared = _by_size(members, percent)
                best, other = np.zeros(len(ids)), np.full(len(ids), -1)
                for i, start, end, most in compared:
                    both = sizes[i] + sizes[start:end]
                    near = (component[start:end] != component[i]) & _similar(most, both, percent)
                    likeness = np.where(near, most / (both - most), 0)
                    higher = likeness > best[start:end]
                    best[start:end][higher], other[start:end][higher] = likeness[higher], i
                    if len(likeness) and likeness.max() > best[i]:
                        best[i], other[i] = likeness.max(), start + likeness.argmax()
                at = np.flatnonzero(other >= 0)
                yield from _new_pairs(ids[at], ids[other[at]], emitted)

    return nearest


def _search_tiles(percent: int):
    """All pairs of a tile's sets that are in different components and have a bound that is high enough."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        emitted = set()
        for batch in batches:
            for members in batch.column("members"):
                ids, component, sizes, compared = _by_size(members, percent)
                for i, start, end, most in compared:
                    near = (component[start:end] != component[i]) & _similar(most, sizes[i] + sizes[start:end], percent)
                    if near.any():
                        yield from _new_pairs(ids[start:end][near], np.broadcast_to(ids[i], near.sum()), emitted)

    return search


def _decide(percent: int):
    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (a, at), (b, bt) = (((x := batch.column(k)).values.to_numpy(), x.offsets.to_numpy()) for k in ("a_shingles", "b_shingles"))
            keep = np.zeros(batch.num_rows, dtype=bool)
            for i in range(batch.num_rows):
                x, y = a[at[i]:at[i + 1]], b[bt[i]:bt[i + 1]]
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                keep[i] = _similar(shared, len(both), percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return decide


def _linked(pairs: DataFrame, signed: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of sets that are similar enough, by intersection of their sorted shingles."""
    pairs = gathered(pairs.select("a", "b"))
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    owners = gathered(signed.join(ends, "set_id", "left_semi").select("id"))
    sets = docs.join(broadcast_if_small(owners, BROADCAST_IDS), "id", "left_semi").select("text").mapInArrow(
        _shingle_arrays, "set_id long, shingles array<long>")
    side = {k: sets.select(F.col("set_id").alias(k), F.col("shingles").alias(f"{k}_shingles")) for k in "ab"}
    joined = pairs.join(side["a"], "a").join(side["b"], "b").select("a", "b", "a_shingles", "b_shingles")
    return gathered(joined.mapInArrow(_decide(percent), "a long, b long"))


def _pairs_across(tiles: DataFrame, members: DataFrame, signed: DataFrame, joined: DataFrame, search, once: bool, percent: int) -> DataFrame:
    """Pairs ``a, b`` that ``search`` finds in the tiles whose sets are not one component of ``joined`` yet.

    With ``once`` each set is looked up in its largest tile only.
    """
    labelled = (members.select("tile", "set_id").join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
                .withColumn("component", F.coalesce("component", "set_id")))
    mixed = labelled.groupBy("tile").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    chunks = tiles.where("run is not null").join(mixed, "tile").select("run", "tile", "least", "most", "sets")
    across = (chunks.alias("x").join(chunks.alias("y"), F.expr("x.run = y.run and x.tile < y.tile and not (x.least = x.most and y.least = y.most and x.least = y.least)"))
              .select(F.xxhash64("x.tile", "y.tile").alias("tile"), F.explode(F.array_union("x.sets", "y.sets")).alias("set_id")))
    open_tiles = (labelled.join(mixed.where("least < most").select("tile"), "tile", "left_semi").select("tile", "set_id")
                  .unionByName(across))
    labelled_sets = signed.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    bands = (open_tiles.join(labelled_sets.select("set_id", "component", "n"), "set_id").groupBy("tile")
             .agg(F.collect_list(F.struct("set_id", "component", "n")).alias("members")).select("members")
             .mapInArrow(_size_bands(percent), "tile long, sets array<long>").dropDuplicates(["tile"]))
    searched = bands.select("tile", F.size("sets").alias("size"), F.explode("sets").alias("set_id"))
    if once:
        searched = searched.groupBy("set_id").agg(F.max(F.struct("size", "tile")).alias("largest")).select("set_id", "largest.tile")
    return (searched.select("tile", "set_id").join(labelled_sets, "set_id").groupBy("tile")
             .agg(F.collect_list(F.struct("set_id", "component", "n", "signature")).alias("members")).select("members")
             .mapInArrow(search(percent), "a long, b long").distinct())


def _components(docs: DataFrame, id: str, text: str, percent: int) -> DataFrame:
    """``id, text_hash, n_shingles, set_id, component`` for every row of ``docs``, the component named by one of its sets."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    described = reliable_checkpoint(docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        _describe, "id long, text_hash long, n_shingles long, set_id long, signature binary, counters array<long>, counts array<long>"))
    documents = described.where("counters is null").drop("counters", "counts")
    often = (described.where("counters is not null").select(F.explode(F.arrays_zip("counters", "counts")).alias("x"))
             .groupBy("x.counters").agg(F.sum("x.counts").alias("n")).orderBy(F.desc("n"), "counters").limit(1 << (COUNTER_BITS - 4)))
    frequent = spark.sparkContext.broadcast(np.array([r[0] for r in often.collect()], dtype=np.int64))

    leading = docs.select("text").mapInArrow(_leading_shingles(frequent, percent), "shingle long, set_id long")
    tiles = leading.repartition("shingle").sortWithinPartitions("shingle", "set_id").mapInArrow(_tiles, "tile long, run long, sets array<long>")
    tiles = reliable_checkpoint(tiles.groupBy("tile").agg(
        F.first("run").alias("run"), F.first("sets").alias("sets"), F.count("*").alias("shared")))

    members = tiles.select("tile", "shared", F.explode("sets").alias("set_id"))
    # A tile's head is the set with the most tiles: the text that others were copied from shares the most.
    tiles_per_set = members.groupBy("set_id").agg(F.count("*").alias("n"))
    best = members.join(tiles_per_set, "set_id").groupBy("tile").agg(F.max(F.struct("n", "set_id")).alias("head"))
    headed = members.join(best.select("tile", F.col("head.set_id").alias("head")), "tile")
    signed = reliable_checkpoint(
        documents.join(members.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature")))
    side = {k: signed.select(F.col("set_id").alias(k), F.col("n").alias(f"{k}_n"), F.col("signature").alias(f"{k}_signature")) for k in "ab"}
    heads = (headed.where("set_id != head").groupBy(F.col("set_id").alias("a"), F.col("head").alias("b")).agg(F.sum("shared").alias("shared"))
             .groupBy("a").agg(F.max_by("b", F.struct("shared", "b")).alias("b")))
    near = heads.join(side["a"], "a").join(side["b"], "b").select("a", "b", "a_n", "b_n", "a_signature", "b_signature").mapInArrow(
        _bound_pairs(percent), "a long, b long")
    links = _linked(near, signed, docs, percent)

    # What is not one component yet is searched within size bands.
    for search, once in ((_nearest_outside, True), (_search_tiles, False)):
        pairs = _pairs_across(tiles, members, signed, gathered(connected_components(links)), search, once, percent)
        links = gathered(links.unionByName(_linked(pairs, signed, docs, percent)))
    joined = gathered(connected_components(links)).withColumnRenamed("node", "set_id")

    return documents.drop("signature").join(joined, "set_id", "left").select(
        "id", "text_hash", "n_shingles", "set_id", F.coalesce("component", "set_id").alias("component"))


def near_duplicate_components(docs: DataFrame, *, id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """``id, n_shingles, set_id, component_id`` for every row of ``docs``; see the module's description."""
    documents = _components(docs, id, text, percent)
    smallest = documents.where("n_shingles > 0").groupBy("component").agg(F.min("id").alias("smallest"))
    return documents.join(smallest, "component", "left").select(
        F.col("id").alias(id), "n_shingles", "set_id",
        F.when(F.col("id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("id"))).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, *, id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each component: that of smallest id, or any where none has one.

    Rows are told apart by id and text, so a text stays when another one with
    its id goes. Rows without words all stay.
    """
    rows = (_components(docs, id, text, percent).where("n_shingles > 0")
            .groupBy("component", "id", "text_hash").agg(F.count("*").alias("n")))
    # Ids come before missing ones.
    first = rows.groupBy("component").agg(
        F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "text_hash")).alias("first"), F.sum("n").alias("all")).where("all > 1")
    judged = rows.join(first, "component").select(
        F.col("id").alias("copy_id"), F.col("text_hash").alias("copy_hash"), "n",
        (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash"))).alias("stays"))
    judged = reliable_checkpoint(judged.where("n > 1 or not stays"))

    def same(found: DataFrame):
        return F.col(id).cast("long").eqNullSafe(found["copy_id"]) & (F.xxhash64(F.col(text).cast("string")) == found["copy_hash"])

    extra = broadcast_if_small(judged.where("not stays"), BROADCAST_IDS)
    kept = docs.join(extra, same(extra), "left_anti")
    repeated = judged.where("stays")
    if repeated.isEmpty():
        return kept
    repeated = broadcast_if_small(repeated, BROADCAST_IDS)
    return kept.join(repeated, same(repeated), "left_anti").unionByName(kept.join(repeated, same(repeated), "left_semi").dropDuplicates([id, text]))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shingle count and near-duplicate component."""
    return near_duplicate_components(read_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id", "set_id")
