"""Collocations: phrases whose words stand together far more often than apart.

Texts are cut into pieces at punctuation and line ends, and pieces into words,
A-Z lower-cased. Every few megabytes of text become one shard with an FM-index
over word numbers: the word before each of the sorted suffixes (their
Burrows-Wheeler transform). Suffixes are sorted by as many words as a phrase
can have, and a phrase is an interval of them.

* Counting the words that stand before an interval's suffixes gives the
  phrase's extensions to the left, with their counts and intervals.
* An interval lies within that of the same phrase without its last word, so
  the intervals of one length also tell what their phrases extend to the right.

Phrases grow by one word at a time. After each length the shards' counts are
summed, and only phrases that are frequent over all shards are extended: a
frequent phrase has only frequent parts. The shards learn of these by a bitmap
of fixed size, hashed from the phrases; phrases that share a bit by chance are
counted and then dropped like all infrequent ones.

Shards name phrases by 64-bit hashes; the text of the frequent ones is added at
the end. Counts are exact. A null text is empty, and a null language is `und`. Empty
texts, repeated texts and texts of any length count like all others; a table
without frequent phrases gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotflow.llm import wordscan
from ballotflow.llm.batches import small_batches
from ballotflow.tables import read_table, reliable_checkpoint, run_folder

LONGEST = 5
LEAST_COUNT = 100
BEST = 2000
UNDETERMINED = "und"
#: Text bytes of a shard; a single longer text is a shard of its own.
SHARD_BYTES = 4 << 20
#: Shards in a row group of the stored index. Spark decodes a whole group at once, and Parquet would look at its size after 100 rows only.
GROUP_SHARDS = 4
#: Bits of the bitmap that names frequent phrases, as a power of two.
FILTER_BITS = 26
#: Shards that are first asked for the text of frequent phrases.
FIRST_SHARDS = 8

_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
_WORD = ~_ENDS_PIECE
_WORD[list(b" \t")] = False

INDEX_COLUMNS = "draw long, langs array<string>, lang_words array<long>, words array<string>, word_langs binary, preceding binary"


def preceding_words(text: np.ndarray, depth: int) -> np.ndarray:
    """The word before each suffix of ``text``, suffixes ordered by their first ``depth`` words."""

    def refined(ranks: np.ndarray, shift: int, by: np.ndarray) -> np.ndarray:
        later = np.zeros_like(by)
        later[:len(by) - shift] = by[shift:]
        return np.unique(ranks * (by.max() + 1) + later, return_inverse=True)[1]

    single = ranks = text.astype(np.int64)
    known = 1
    while known < min(depth, len(text)):
        doubled = 2 * known <= depth
        ranks = refined(ranks, known, ranks if doubled else single)
        known = 2 * known if doubled else known + 1
    return np.roll(text, 1)[np.argsort(ranks)]


def _order(numbers: np.ndarray) -> np.ndarray:
    """Where numbers below 2**31 lie in ascending order, equal ones by place."""
    keyed = numbers.astype(np.int64) << 32 | np.arange(len(numbers))
    keyed.sort()
    return keyed & 0xFFFFFFFF


def _word_keys(hashes: np.ndarray, lang: np.ndarray, names: list[str]) -> np.ndarray:
    """Words named over all shards, those of each language apart."""
    salt = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in names], np.uint64)
    return wordscan.mix(hashes ^ salt[lang])


def _packed(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on; as small numbers are frequent, this compresses well."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(packed: pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<i4").reshape(-1)


def _strings(found: wordscan.Words) -> pa.Array:
    """All words of a slice, each followed by what lies between it and the next one."""
    edges = np.column_stack([found.start, found.end]).astype(np.int32).reshape(-1)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(found.data)])


def _build_index(depth: int, shard_bytes: int):
    """One row per shard: its languages and words, and the words before its sorted suffixes (0 ends a piece)."""

    def shard(parts: list[tuple], names: list[str]) -> pa.RecordBatch:
        hashes, breaks, lang = (np.concatenate([p[k] for p in parts]) for k in range(3))
        keys, number, counts = np.unique(_word_keys(hashes, lang, names), return_inverse=True, return_counts=True)
        number = np.argsort(np.argsort(-counts, kind="stable"))[number]
        at = np.empty(len(keys), np.int64)
        at[number] = np.arange(len(number))  # any place where the word stands
        first = np.cumsum([0, *(len(p[0]) for p in parts)])
        by_place = np.argsort(at)
        cuts = np.searchsorted(at[by_place], first)
        words = pa.concat_arrays([p[3].take(pa.array(2 * (at[by_place[x:y]] - start))) for p, start, x, y in zip(parts, first, cuts, cuts[1:], strict=False)])
        words = words.cast(pa.string()).take(pa.array(np.argsort(by_place)))
        text = np.zeros(len(hashes) + np.count_nonzero(breaks), np.int32)  # a 0 before every piece
        text[np.arange(len(hashes)) + np.cumsum(breaks)] = number + 1
        return pa.RecordBatch.from_arrays(
            [pa.array(wordscan.mix(keys.sum(keepdims=True)) >> np.uint64(33), pa.int64()), pa.array([names]), pa.array([np.bincount(lang, minlength=len(names))]), pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words),
             pa.array([lang[at].tobytes()]), pa.array([_packed(preceding_words(text, depth))])],
            ["draw", "langs", "lang_words", "words", "word_langs", "preceding"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, names = [], 0, {}
        for batch in batches:
            langs = np.array([names.setdefault(x, len(names)) for x in batch.column("lang").to_pylist()], np.int32)
            for row, end, data, offsets in wordscan.slices(batch.column("text")):
                found = wordscan.words(data, offsets, _WORD)
                if not len(found.start):
                    continue
                ended = np.concatenate([[0], np.cumsum(_ENDS_PIECE[data])])[found.start]
                breaks = np.ones(len(ended), dtype=bool)
                breaks[1:] = ended[1:] != ended[:-1]
                breaks[found.first[:-1][found.counts > 0]] = True
                parts.append((wordscan.word_hashes(found), breaks, np.repeat(langs[row:end], found.counts), _strings(found)))
                size += len(data)
                if size >= shard_bytes:
                    yield shard(parts, list(names))
                    parts, size = [], 0
        if parts:
            yield shard(parts, list(names))

    return build


def _marked(bits: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Which phrases' bits are set."""
    bit = key >> np.uint64(64 - FILTER_BITS)
    return bits[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1) > 0


def _by_length(keys: np.ndarray, preceding: np.ndarray, longest: int, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``key, count, word numbers`` of a shard's phrases of one word, two words and so on, whose parts are all marked as frequent."""
    sizes = np.bincount(preceding, minlength=len(keys) + 1)
    # Where the suffix lies that begins one word before each suffix.
    before = np.empty(len(preceding), np.int64)
    before[_order(preceding)] = np.arange(len(preceding))
    start, size, key = np.cumsum(sizes)[:-1], sizes[1:], keys
    phrase = np.arange(len(keys))[:, None]
    usable = np.concatenate([[False], _marked(bits, keys)])
    yield key, size, phrase
    for _ in range(1, longest):
        keep = _marked(bits, key)
        start, size, key, phrase = start[keep], size[keep], key[keep], phrase[keep]
        owner = np.repeat(np.arange(len(start)), size)
        at = np.arange(len(owner)) + (start - np.cumsum(size) + size)[owner]
        word = preceding[at]
        owner, at, word = (x[usable[word]] for x in (owner, at, word))
        _, first, count = np.unique(owner * (len(keys) + 1) + word, return_index=True, return_counts=True)
        owner, begin, word = owner[first], before[at[first]], word[first] - 1
        # The longer phrase without its last word has to be frequent as well.
        within = np.searchsorted(start, begin, side="right") - 1
        keep = (within >= 0) & (begin < start[within] + size[within]) if len(start) else np.zeros(0, dtype=bool)
        owner, begin, word, count = owner[keep], begin[keep], word[keep], count[keep]
        order = np.argsort(begin)
        owner, start, word, size = owner[order], begin[order], word[order], count[order]
        key, phrase = wordscan.mix(keys[word] * np.uint64(3) + key[owner]), np.column_stack([word, phrase[owner]])
        yield key, size, phrase


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, np.ndarray]]:
    """``batch, row, word keys, preceding words`` of every shard."""
    for batch in batches:
        for row in range(batch.num_rows):
            words = batch.column("words")[row].values
            _, offsets, data = words.buffers()
            edges = np.frombuffer(offsets, np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
            hashes = wordscan.word_hashes(wordscan.Words(np.frombuffer(data, np.uint8), edges[:-1], edges[1:], edges[:0]))
            keys = _word_keys(hashes, np.frombuffer(batch.column("word_langs")[row].as_buffer(), np.int32), batch.column("langs")[row].as_py())
            yield batch, row, keys, _unpacked(batch.column("preceding")[row].as_buffer())


def _count(length: int, frequent):
    """Each shard's counts of phrases of ``length`` words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, keys, preceding in _shards(batches):
            *_, (key, size, _) = _by_length(keys, preceding, length, frequent.value)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(size)], ["key", "n"])

    return count


def _name(longest: int, frequent, wanted):
    """Language and text of the phrases that are marked as wanted."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, keys, preceding in _shards(batches):
            words, langs = batch.column("words")[row].values, batch.column("langs")[row].values
            word_langs = np.frombuffer(batch.column("word_langs")[row].as_buffer(), np.int32)
            for key, _, phrase in _by_length(keys, preceding, longest, frequent.value):
                keep = _marked(wanted.value, key)
                key, phrase = key[keep], phrase[keep]
                text = pc.binary_join_element_wise(*(words.take(pa.array(x)) for x in phrase.T), " ")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), langs.take(pa.array(word_langs[phrase[:, 0]])), text], ["key", "lang", "phrase"])

    return name


def _names(found: DataFrame, index: DataFrame, longest: int, bits: np.ndarray) -> DataFrame:
    """``key, lang, phrase`` of all phrases in ``found``.

    A frequent phrase is in many shards, so a few of them are asked first, and
    then ever more of the others for the phrases that are still without a name.
    """
    context, names = index.sparkSession.sparkContext, []
    shards, asked, count = index.count(), 0, FIRST_SHARDS
    frequent, wanted = context.broadcast(bits), bits
    while asked < 1 << 31:
        limit = (1 << 31) * count // shards if count < shards else 1 << 31
        rows = index.where((F.col("draw") >= asked) & (F.col("draw") < limit)).mapInArrow(
            _name(longest, frequent, context.broadcast(wanted)), "key long, lang string, phrase string")
        names.append(reliable_checkpoint(rows.groupBy("key").agg(F.min(F.struct("lang", "phrase")).alias("x"))))
        found = found.join(names[-1], "key", "left_anti")
        wanted, asked, count = _bitmap(found), limit, 8 * count
        if not wanted.any():
            break
    return reduce(DataFrame.unionByName, names).groupBy("key").agg(F.min("x").alias("x")).select("key", "x.*")


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """The bits of the phrases' keys; at most ``2 ** FILTER_BITS`` bits reach the driver, however many phrases there are."""
    bit = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    words = phrases.groupBy(F.shiftrightunsigned(bit, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return bits


def phrase_counts(
    docs: DataFrame, *, text: str = "text", lang: str = "lang", longest: int = LONGEST, least: int = LEAST_COUNT,
    shard_bytes: int = SHARD_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, words, n`` for all phrases found at least ``least`` times, and ``lang, n`` with each language's words."""
    spark = docs.sparkSession
    folder = run_folder(spark, "phrases")
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNDETERMINED)).alias("lang"), F.col(text).cast("string").alias("text"))
    with small_batches(spark):
        docs.mapInArrow(_build_index(longest, shard_bytes), INDEX_COLUMNS).write.option("compression", "zstd").option(
            "parquet.block.row.count.limit", GROUP_SHARDS).parquet(folder)
        index = spark.read.parquet(folder)
        totals = index.select(F.inline(F.arrays_zip("langs", "lang_words"))).groupBy(F.col("langs").alias("lang")).agg(F.sum("lang_words").alias("n"))
        bits, found = np.zeros(1 << (FILTER_BITS - 6), np.uint64), []
        for length in range(1, longest + 1):
            counted = index.select("langs", "words", "word_langs", "preceding").mapInArrow(_count(length, spark.sparkContext.broadcast(bits)), "key long, n long")
            counted = reliable_checkpoint(counted.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
            found.append(counted.withColumn("words", F.lit(length)))
            bits = bits | _bitmap(counted)
        counts = reduce(DataFrame.unionByName, found)
        return reliable_checkpoint(counts.join(_names(counts, index, longest, bits), "key").drop("key")), totals


def collocations(
    docs: DataFrame, *, text: str = "text", lang: str = "lang", longest: int = LONGEST, least: int = LEAST_COUNT, best: int = BEST,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``best`` phrases of two words and more.

    ``a`` counts the phrase, ``l`` and ``r`` the parts of its weakest cut and
    ``n`` all words; the score is a thousand times how much more often the
    parts meet than by chance, rounded down. Phrases that are always part of
    one longer phrase are left out.
    """
    found, totals = phrase_counts(docs, text=text, lang=lang, longest=longest, least=least, shard_bytes=shard_bytes)
    words = F.split("phrase", " ")
    longer = found.where("words > 2").select(
        "lang", F.explode(F.array(F.array_join(F.slice(words, F.lit(1), F.size(words) - 1), " "), F.array_join(F.slice(words, F.lit(2), F.size(words)), " ")))
        .alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    whole = found.where("words > 1").join(longer, ["lang", "phrase"], "left").where("most is null or most < n").select("lang", "phrase", F.col("n").alias("a"))
    cuts = whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(words) - 1))).select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("k") + 1, F.size(words)), " ").alias("rest"))
    parts = found.where(F.col("words") < longest)
    cuts = (cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]).join(totals, "lang"))
    a, l, r, n = (F.col(c).cast("decimal(38,0)") for c in "alrn")
    score = F.call_function("div", F.lit(1000).cast("decimal(38,0)") * a * n, l * r)
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best collocations of every language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
