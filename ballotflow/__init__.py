"""Two-round election analytics on Spark.

The package turns ballot-box result files into a typed vote table and
compares the rounds of a runoff election per region and choice. Every
operator is a DataFrame-in, DataFrame-out function; the caller owns the
SparkSession and the paths.

Subpackages:

* ``functions`` - column expressions: lenient text readings, shares, changes.
* ``operators`` - reusable relational steps (tallies, the fused runoff plan,
  top-n, de-duplication, leaders).
* ``sources`` - landing archives, CSV parsing, Parquet storage.
* ``plans`` - the user-facing reports built from the operators.
* ``streaming`` - Structured Streaming versions of the live reports.
* ``jobs`` - one ``(spark, tables_dir)`` entry per report, reading the
  input tables from a folder of Parquet files.
"""

__all__ = ["functions", "jobs", "operators", "plans", "schema", "sources", "streaming"]
