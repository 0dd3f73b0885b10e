"""Mixing document sources to target weights by temperature.

Every source's share of all tokens is raised to one exponent and normalised
to give its weight. The exponent is found by narrowing an interval until the
weights reach a wanted entropy, or until the source that is repeated most
reaches a repetition limit. A budget turns weights into tokens: a source is
taken whole as often as its tokens fit, and the rest is filled from a fixed
random permutation of its blocks, and of the documents in the block where the
budget ends. Without a given budget, the mix is as small as it can be with
every document in it at least once.

Tokens are words between ASCII white space. Null is a source of its own.
Sources without tokens have no weight, and their documents stay once. Repeated
rows share a place in the permutation. An empty table gives an empty mix. All
sums run in Spark; no list of sources or documents reaches the driver.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ballotflow.llm import wordscan
from ballotflow.tables import broadcast_if_small, read_table, reliable_checkpoint

REPETITION_LIMIT = 2.0
BLOCKS = 1024
BROADCAST_SOURCES = 100_000
#: Exponents tried in one aggregation, and how close the exponent is brought.
TRIES = 32
PRECISION = 1e-9


@F.arrow_udf(LongType())
def count_words(texts: pa.Array) -> pa.Array:
    """Number of words in each text; null has none."""
    out = []
    for _, _, data, offsets in wordscan.slices(texts):
        out += wordscan.words(data, offsets, wordscan.NOT_BLANK).counts.tolist()
    return pa.array(out, pa.int64())


def _narrow(measure, wanted: float, low: float, high: float) -> float:
    """Where the falling function ``measure`` of a list of values meets ``wanted``, searched between low and high."""
    while high - low > PRECISION:
        tries = [low + (high - low) * i / TRIES for i in range(TRIES + 1)]
        above = [i for i, value in enumerate(measure(tries)) if value > wanted]
        at = above[-1] if above else 0
        if at == TRIES:
            return high
        low, high = tries[at], tries[at + 1]
        if not above:
            return low
    return high


def find_exponent(sources: DataFrame, *, entropy: float | None = None, repetition: float | None = None) -> float:
    """The exponent between 0 (equal weights) and 1 (shares as they are) that meets the target.

    ``entropy`` is in nats; ``repetition`` bounds how often the most repeated
    source is taken for each time that the least repeated one is. ``sources``
    has a positive share per row. A target beyond the range gives its end.
    """
    if (entropy is None) == (repetition is None):
        raise ValueError("give either an entropy or a repetition limit")

    def measure(tries: list[float]) -> list[float]:
        found = []
        for a in tries:
            p = F.pow("share", F.lit(a))
            if entropy is not None:
                found.append(F.log(F.sum(p)) - F.sum(p * a * F.log("share")) / F.sum(p))
            else:
                again = F.pow("share", F.lit(a - 1))
                found.append(F.max(again) / F.min(again))
        return [x or 0.0 for x in sources.agg(*(c.alias(f"m{i}") for i, c in enumerate(found))).first()]

    return _narrow(measure, entropy if entropy is not None else repetition, 0.0, 1.0)


def mix_sources(
    docs: DataFrame, *, id: str = "doc_id", text: str = "text", source: str = "source", entropy: float | None = None,
    repetition: float | None = None, budget: int | None = None, seed: int = 0,
) -> DataFrame:
    """``docs`` with each row as often as the mix takes it.

    Adds ``_copy`` (from 1), ``_weight`` (the source's) and ``_order``, a
    random key that shuffles the mix when sorted by.
    """
    columns = [c for c in docs.columns if c not in ("_copy", "_weight", "_order")]
    key = F.xxhash64(F.lit(seed), F.col(id), F.col(text))
    block = F.pmod(key, F.lit(BLOCKS))
    measured = reliable_checkpoint(docs.select(
        F.col(source).alias("source"), F.xxhash64(F.lit(seed + 1), block).alias("block"), key.alias("key"), count_words(text).alias("tokens")))
    blocks = reliable_checkpoint(measured.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")))
    totals = reliable_checkpoint(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0"))
    everything = totals.agg(F.sum("tokens")).first()[0] or 0
    shares = totals.withColumn("share", F.col("tokens") / F.lit(float(max(1, everything))))
    exponent = find_exponent(shares, entropy=entropy, repetition=repetition)
    norm, least = shares.agg(F.sum(F.pow("share", F.lit(exponent))), F.min(F.pow("share", F.lit(exponent - 1)))).first()
    weight = F.pow("share", F.lit(exponent)) / F.lit(norm or 1.0)
    # Times that a source is taken: its weight of the budget over its own tokens.
    times = F.pow("share", F.lit(exponent - 1)) / F.lit(least or 1.0) if budget is None else weight * F.lit(float(budget)) / F.col("tokens")
    times = F.round(times, 6)
    plan = shares.select(
        "source", weight.alias("_weight"), F.floor(times).cast("int").alias("whole"), ((times - F.floor(times)) * F.col("tokens")).alias("rest"))

    # The last block that the remaining tokens reach, and the last document in it.
    joined = blocks.join(broadcast_if_small(plan, BROADCAST_SOURCES), _same_source(blocks, plan))
    joined = joined.select(blocks["source"], "block", "tokens", "rest")
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy("block")) - F.col("tokens")
    reached = (joined.withColumn("before", before).where("before < rest").groupBy("source")
               .agg(F.max("block").alias("last_block"), F.max_by(F.col("rest") - F.col("before"), "block").alias("left")))
    partial = measured.join(broadcast_if_small(reached, BROADCAST_SOURCES), _same_source(measured, reached) & (measured["block"] == reached["last_block"]))
    partial = partial.select(measured["source"], "last_block", "left", "key", "tokens")
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy("key")) - F.col("tokens")
    ends = partial.withColumn("before", before).where("before < left").groupBy("source", "last_block").agg(F.max("key").alias("last_key"))
    plan = plan.join(ends, _same_source(plan, ends), "left").select(plan["source"].alias("_source"), "_weight", "whole", "last_block", "last_key")
    plan = broadcast_if_small(reliable_checkpoint(plan), BROADCAST_SOURCES)

    placed = docs.select(*columns, key.alias("_key"), F.xxhash64(F.lit(seed + 1), block).alias("_block"))
    placed = placed.join(plan, placed[source].eqNullSafe(plan["_source"]), "left")
    more = F.coalesce(F.expr("_block < last_block or (_block = last_block and _key <= last_key)"), F.lit(False)).cast("int")
    copies = F.coalesce(F.col("whole") + more, F.lit(1))
    return (placed.withColumn("_copies", copies).where("_copies > 0")
            .select(*columns, "_weight", "_key", F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy"))
            .withColumn("_order", F.xxhash64(F.lit(seed + 2), "_copy", "_key")).drop("_key"))


def _same_source(left: DataFrame, right: DataFrame):
    return left["source"].eqNullSafe(right["source"])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed so that no source is repeated more than twice, with their place in the mix."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs, repetition=REPETITION_LIMIT)
    return mixed.select("doc_id", "source", F.col("_copy").alias("copy"), F.col("_weight").alias("weight"), F.col("_order").alias("shuffle_key"))
