"""Loading input tables and choosing working folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Java compiles no method of over 8000 bytes. Spark's code for rows of many columns easily gets longer and would be interpreted.
WIDE_ROWS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """The session's settings have these values within this context."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts, from ``spark.checkpoint.dir``.

    Jobs that have to write intermediate or result tables without being given
    a folder write below it. It must be visible to every executor, so a
    machine-local fallback is never chosen here.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return folder.rstrip("/")


def qualified(folder: str) -> str:
    """``folder`` as it stands in the file paths that Spark reports; without a scheme it is one of the default file system."""
    spark = SparkSession.active()
    path = spark._jvm.org.apache.hadoop.fs.Path(folder.rstrip("/"))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared folder, unique to this call."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder, its lineage cut.

    Applies the session's ``spark.checkpoint.dir`` to the context first when
    only the setting is present, so reliable checkpoints work either way.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(spark))
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The count runs once here, so pass a small or materialised DataFrame (a
    lookup table, a checkpointed set); beyond the bound the join falls back
    to a shuffle.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
