"""Publishes the runoff tables as one application.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER ballotflow/publish.py --landing FOLDER --raw FOLDER OUTPUT
    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER ballotflow/publish.py --table BALLOT_ROWS_PARQUET OUTPUT

With ``--landing`` the result archives of a folder are unpacked to the raw
folder and parsed first, and what each archive contributed is written to
``_archives`` in the raw folder; with ``--table`` raw ballot rows are read from Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ballotflow.schema import PUBLISHED_TABLES
from ballotflow.sources import archives, store


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Write the fact table and the eight runoff tables.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--landing", help="folder of result archives")
    source.add_argument("--table", help="Parquet table of raw ballot rows")
    parser.add_argument("--raw", help="folder for the unpacked CSV files (needed with --landing)")
    parser.add_argument("--mode", choices=store.WRITE_MODES, default="overwrite")
    parser.add_argument("output", help="folder that the nine datasets are written to")
    options = parser.parse_args(arguments)
    if options.landing and not options.raw:
        parser.error("--landing needs --raw")

    spark = SparkSession.builder.appName("publish-runoff-tables").getOrCreate()
    if options.landing:
        listing, folder = archives.landing_listing(spark, options.landing)
        account = store.publish_from_landing(spark, listing, folder, options.raw, options.output, options.mode)
        account.write.mode("overwrite").parquet(f"{options.raw.rstrip('/')}/_archives")
        store.written_counts(spark, options.output.rstrip("/"), PUBLISHED_TABLES).show(truncate=False)
    else:
        store.publish_results(spark, store.read_parquet(spark, options.table), options.output, options.mode).show(truncate=False)


if __name__ == "__main__":
    main()
