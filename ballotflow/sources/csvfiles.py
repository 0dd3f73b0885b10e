"""Result CSV files: header checks and parsing bound to columns by name.

Result files are ``;``-separated, quoted with ``"``, ISO-8859-1 encoded, with
a header line and LF or CRLF line ends. Spark's CSV reader binds fields by
position, so files are grouped by their header layout (known from staging,
where each member's first line is read) and each layout is scanned with a
schema in its own column order; the required columns are then selected by
name and the layouts unioned. Files stay splittable, so a large member is
parsed by many tasks. The reader passes over lines that hold only white space;
staging notes which files have any, and these lines are read as text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotflow.schema import BALLOT_COLUMNS, RAW_REQUIRED, SOURCE_FILE
from ballotflow.sources.zipmembers import RENAMED, readable_name
from ballotflow.tables import qualified

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "ISO-8859-1",
    "enforceSchema": "true",
    "mode": "PERMISSIVE",
    "multiLine": "false",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Encoding names accepted as aliases of ISO-8859-1, which Spark's CSV reader
# does not itself recognise under those names.
ENCODING_ALIASES = {"latin1": "ISO-8859-1", "latin-1": "ISO-8859-1", "l1": "ISO-8859-1"}

_GLOB = str.maketrans({c: "\\" + c for c in "{}[]*?\\"})


def _last_field(column: F.Column) -> F.Column:
    """A line's last field without the CR of a CRLF line end; quotes that the CR kept the parser from removing go too."""
    bare = F.regexp_replace(column, r"\r\z", "")
    quoted = F.replace(F.substring(bare, F.lit(2), F.length(bare) - 2), F.lit('""'), F.lit('"'))
    return F.when(column.endswith("\r"), F.when(bare.rlike(r'(?s)\A".*"\z'), quoted).otherwise(bare)).otherwise(column)


def _fields(header: Sequence[str], required: Sequence[str]) -> list[str]:
    """Names for the fields of a header: the required ones where they first occur, a number for all others.

    So names that differ only by case, repeat or are empty can't clash.
    """
    return [h if h in required and h not in header[:i] else f"_{i}" for i, h in enumerate(header)]


def _white_space_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``value, file_path`` of lines without any other character; their white space is the first field."""
    lines = spark.read.option("lineSep", "\n").text(paths)
    value = F.regexp_replace("value", r"\r\z", "")
    return lines.select(value.alias("value"), "_metadata.file_path").where(F.col("value").rlike(r"\A[\x00-\x20]+\z"))


def header_check(headers: DataFrame, required: Sequence[str] = RAW_REQUIRED) -> DataFrame:
    """Adds ``missing`` (required names absent, in required order) and ``reordered``.

    ``reordered`` is true when the required columns present appear in another
    relative order than in the raw ballot row layout.
    """
    req = F.array(*[F.lit(c) for c in required])
    layout = F.array(*[F.lit(c) for c in BALLOT_COLUMNS if c in required])
    present = F.filter("header", lambda x: F.array_contains(req, x))
    expected = F.filter(layout, lambda x: F.array_contains(F.col("header"), x))
    return headers.withColumn(
        "missing", F.filter(req, lambda x: ~F.array_contains(F.col("header"), x))
    ).withColumn("reordered", present != expected)


def validate_csv_headers(members: DataFrame) -> DataFrame:
    """One row per member: ``archive, member, columns, missing, reordered``."""
    return header_check(members).select(
        "archive", "member", F.col("header").alias("columns"), "missing", "reordered"
    )


def csv_scan(
    spark: SparkSession,
    raw_folder: str,
    manifest: DataFrame,
    required: Sequence[str] = RAW_REQUIRED,
    sep: str = ";",
    encoding: str = "ISO-8859-1",
    report_folder: str | None = None,
) -> DataFrame:
    """Parse staged members into raw text rows: ``source_file`` plus ``required``.

    ``manifest`` has one row per staged member (``member``, ``header`` and, if
    known, ``blank_lines``: whether lines of white space are among its lines).
    Members whose header lacks a required column give no rows; they are
    written to ``report_folder`` when one is given (``member``, ``header``,
    ``missing``). Empty fields are null, quotes are removed, nothing is
    trimmed.
    """
    required = list(required)
    options = dict(CSV_OPTIONS, sep=sep, encoding=ENCODING_ALIASES.get(encoding.lower(), encoding))
    blank = F.col("blank_lines") if "blank_lines" in manifest.columns else F.lit(True)
    checked = header_check(manifest.select("member", "header", blank.alias("blank_lines")), required)
    if report_folder:
        checked.where(F.size("missing") > 0).select("member", "header", "missing").write.mode(
            "overwrite"
        ).parquet(report_folder)
    # One row per distinct layout, with its files: metadata the scan needs on
    # the driver anyway to plan the file splits.
    layouts = (
        checked.where(F.size("missing") == 0)
        .groupBy("header")
        .agg(F.sort_array(F.collect_list("member")).alias("members"),
             F.sort_array(F.collect_list(F.when(F.col("blank_lines"), F.col("member")))).alias("blank"))
        .collect()
    )
    root = raw_folder.rstrip("/")
    prefix = qualified(raw_folder) + "/"
    out_schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in [SOURCE_FILE, *required]]
    )
    path = F.url_decode(F.replace(F.col("file_path"), F.lit("+"), F.lit("%2B")))
    name = F.substring(path, len(prefix) + 1, 1 << 30)
    own = F.regexp_replace(F.substring(name, len(RENAMED) + 1, 1 << 30), r"(\A|/)n([^/]*)\z", "$1$2")
    member = F.when(name.startswith(RENAMED), own).otherwise(name).alias(SOURCE_FILE)
    parts = []
    for row in layouts:
        names = _fields(row["header"], required)
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        paths, blank = ([f"{root}/{readable_name(m)}".translate(_GLOB) for m in row[k]] for k in ("members", "blank"))
        df = spark.read.schema(schema).options(**options).csv(paths)
        fields = []
        for c in required:
            # A short line ends before the last column, so its CR is in the last field that it has.
            later = [F.col(x) for x in names[names.index(c) + 1:] if x in required]
            ends = F.coalesce(*later).isNull() if later else F.lit(True)
            fields.append(F.nullif(F.when(F.col(c).endswith("\r") & ends, _last_field(F.col(c))).otherwise(F.col(c)), F.lit("")).alias(c))
        parts.append(df.select("*", "_metadata.file_path").select(member, *fields))
        if blank:
            first = [F.when(F.lit(c == names[0]), F.col("value")).alias(c) for c in required]
            parts.append(_white_space_lines(spark, blank).select(member, *first))
    if not parts:
        return spark.createDataFrame([], out_schema)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
