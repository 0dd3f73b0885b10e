"""Files of compressed token ids, and reading documents back from them.

Documents are put in ascending order of id by one range exchange of their
texts, encoded, and written in segments. A segment is one row of a Parquet
dataset: its place (`part`, `segment`), the ids and token counts of its
documents, and their token ids as independently coded blocks with checksums
(see ``range_coder``). Spark's writer commits the files, so a lost task
leaves nothing behind, and any store that Spark can write to will do.

Null and empty texts hold only the end id. Rows without an id come first.
Repeated ids are documents of their own, next to each other. An empty table
gives a dataset without rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotflow.llm.range_coder import decode_blocks, encode_blocks
from ballotflow.llm.tokens import WordEncoder, tokenizer_text
from ballotflow.tables import broadcast_if_small, read_table, run_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
#: Ids from which a segment is closed; its blocks are coded side by side.
SEGMENT_IDS = 4_000_000
BROADCAST_SEGMENTS = 200_000
_SCHEMA = "part int, segment int, doc_ids array<long>, n_tokens array<int>, n_ids long, blocks binary"


def write_token_files(
    docs: DataFrame, path: str, *, id: str = "doc_id", text: str = "text", tokenizer: str | None = None, end_id: int = END_ID,
) -> None:
    """Encode every whole text, append ``end_id``, and write all ids to ``path`` in ascending order of document id."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer, TOKENIZER))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, segment = WordEncoder(definition.value), TaskContext.get().partitionId(), 0
        names, counts, ids = [], [], []

        def close() -> pa.RecordBatch:
            tokens = np.concatenate(ids)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([segment], pa.int32()), pa.array([[x for n in names for x in n.to_pylist()]], pa.list_(pa.int64())),
                pa.array([np.concatenate(counts)], pa.list_(pa.int32())), pa.array([len(tokens)], pa.int64()), pa.array([encode_blocks(tokens)], pa.binary()),
            ], ["part", "segment", "doc_ids", "n_tokens", "n_ids", "blocks"])

        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                own, count = encoder.encode(some.column("text"), end_id)
                names.append(some.column("id"))
                counts.append(count.astype(np.int32))
                ids.append(own)
                if sum(map(len, ids)) >= SEGMENT_IDS:
                    yield close()
                    segment += 1
                    names, counts, ids = [], [], []
        if ids:
            yield close()

    ordered = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(encode, _SCHEMA).write.mode("errorifexists").parquet(path)


def read_token_files(spark: SparkSession, path: str, *, with_ids: bool = False) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files, with its ``ids`` on request.

    ``start`` counts the ids of all documents before; the checksum is over the
    ids as little-endian 32-bit integers.
    """
    files = spark.read.schema(_SCHEMA).parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    starts = files.select("part", "segment", within.alias("within"), "n_ids").join(parts, "part")
    starts = starts.select("part", "segment", (F.col("part_start") + F.col("within")).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                names, counts = (batch.column(c)[row].values for c in ("doc_ids", "n_tokens"))
                ids = decode_blocks(batch.column("blocks")[row].as_py()).astype("<u4")
                bounds = np.concatenate([[0], np.cumsum(counts.to_numpy(), dtype=np.int64)])
                before = batch.column("before")[row].as_py()
                own = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
                columns = [names, pa.array(bounds[:-1] + before), pa.array(np.diff(bounds)), pa.array([zlib.crc32(x) for x in own], pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    columns + ([pa.array(own, pa.list_(pa.int64()))] if with_ids else []), ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:4 + with_ids])

    placed = files.select("part", "segment", "doc_ids", "n_tokens", "blocks").join(broadcast_if_small(starts, BROADCAST_SEGMENTS), ["part", "segment"])
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to files in the shared folder, and describe each document from them."""
    path = run_folder(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path)
    return read_token_files(spark, path)
