"""Checks of the raw ballot rows before they are tallied.

These reports read every row, all offices and repeats included, and point
at dirt: unreadable counts, exact repeats, re-sent bulletins, stations whose
counts disagree, bulletins that do not add up, and impossible times.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotflow.functions import read_int, read_time
from ballotflow.operators.dedup import exact_copies, latest_bulletins_in_place
from ballotflow.plans.offices import MAX_LOOKUP_ROWS
from ballotflow.plans.sqltext import cols, int_of, time_of
from ballotflow.schema import (
    BALLOT_COLUMNS,
    CHOICE,
    CLOSED,
    ELIGIBLE,
    ABSENT,
    OFFICE,
    OPENED,
    PRESENT,
    RECEIVED,
    ROUND,
    SOURCE_FILE,
    STATE,
    STATION,
    VOTES,
)
from ballotflow.tables import WIDE_ROWS, broadcast_if_small, settings

# Numeric text columns checked by count_parse_failures, in report order.
NUMERIC_COLUMNS = [
    ROUND, OFFICE, ELIGIBLE, PRESENT, ABSENT, VOTES, "QT_ELEITORES_BIOMETRIA_NH",
]


def _stations_known(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in STATION:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def count_parse_failures(ballot_rows: DataFrame) -> DataFrame:
    """Per numeric column: all rows, null rows, unreadable rows and negative rows.

    One global aggregation computes every count in a single scan; the result
    is then unpivoted to one row per column.
    """
    aggs = [F.count("*").alias("rows")]
    for c in NUMERIC_COLUMNS:
        v = read_int(c)
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(F.col(c).isNotNull() & v.isNull()).alias(f"{c}__bad"),
            F.count_if(v < 0).alias(f"{c}__neg"),
        ]
    wide = ballot_rows.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.col(f"{c}__null").alias("null_rows"),
                    F.col(f"{c}__bad").alias("bad_rows"),
                    F.col(f"{c}__neg").alias("negative_rows"),
                )
                for c in NUMERIC_COLUMNS
            ]
        )
    ).alias("c")
    return wide.select("rows", per_column).select(
        "c.column", "rows", "c.null_rows", "c.bad_rows", "c.negative_rows"
    )


def _with_faults(ballot_rows: DataFrame, office_codes: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """The rows joined to the office lookup, and for each reason whether it holds (never null).

    The office lookup is a handful of codes and is broadcast after its size
    is checked.
    """
    known = (
        office_codes.select(read_int(OFFICE).alias("_code"))
        .where(F.col("_code").isNotNull())
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    rows = ballot_rows.join(
        broadcast_if_small(known, MAX_LOOKUP_ROWS), read_int(ballot_rows[OFFICE]) == F.col("_code"), "left"
    )
    return rows, {
        "round": ~F.coalesce(read_int(ROUND).isin(1, 2), F.lit(False)),
        "office": F.col("_known").isNull(),
        "votes": F.coalesce(read_int(VOTES) < 0, F.lit(True)),
        "state": F.col(STATE).isNull(),
        "choice": F.col(CHOICE).isNull(),
    }


def _reasons(faults: dict[str, Column]) -> Column:
    return F.array_compact(F.array(*[F.when(holds, F.lit(reason)) for reason, holds in faults.items()])).alias("reasons")


def quarantine_reasons(ballot_rows: DataFrame, office_codes: DataFrame) -> DataFrame:
    """Every raw row with ``reasons``, the list of why it cannot be tallied (empty if none).

    Reasons, in order: ``round`` (not 1 or 2), ``office`` (not a known office
    code), ``votes`` (unreadable or negative), ``state`` and ``choice`` (null).
    """
    rows, faults = _with_faults(ballot_rows, office_codes)
    return rows.select(*ballot_rows.columns, _reasons(faults))


def _split(ballot_rows: DataFrame, office_codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with at least one reason, with their reasons; the other rows). Lists are made for the former only."""
    rows, faults = _with_faults(ballot_rows, office_codes)
    bad = reduce(or_, faults.values())
    return rows.where(bad).select(*ballot_rows.columns, _reasons(faults)), rows.where(~bad).select(*ballot_rows.columns)


def quarantine_bad_rows(ballot_rows: DataFrame, office_codes: DataFrame) -> DataFrame:
    """Raw rows with at least one reason, repeats kept."""
    return _split(ballot_rows, office_codes)[0]


def split_bad_rows(
    ballot_rows: DataFrame, office_codes: DataFrame, folder: str, mode: str = "overwrite"
) -> tuple[str, str]:
    """Write quarantined rows to ``<folder>/quarantine`` and the rest to ``<folder>/valid``.

    The two writes filter the same rows with complementary conditions, so
    every input row lands in exactly one table. Two filtered scans are
    cheaper than one write partitioned by status, which would sort every row
    inside its task. Returns the two table folders.
    """
    bad = f"{folder}/quarantine"
    good = f"{folder}/valid"
    with settings(ballot_rows.sparkSession, WIDE_ROWS):
        for rows, table in zip(_split(ballot_rows, office_codes), (bad, good)):
            rows.write.mode(mode).parquet(table)
    return bad, good


def repeated_rows(ballot_rows: DataFrame) -> DataFrame:
    """Rows occurring more than once, identical in every column, with their copies."""
    return exact_copies(ballot_rows, min_copies=2)


def resent_bulletins(ballot_rows: DataFrame) -> DataFrame:
    """Station rounds whose rows came from more than one file, with first and last receipt."""
    rows = _stations_known(ballot_rows).withColumn("_round", read_int(ROUND))
    t = read_time(RECEIVED)
    return (
        rows.where(F.col("_round").isNotNull())
        .groupBy(*STATION, F.col("_round").alias(ROUND))
        .agg(
            F.count_distinct(SOURCE_FILE).alias("files"),
            F.min(t).alias("first_received"),
            F.max(t).alias("last_received"),
        )
        .where(F.col("files") > 1)
    )


def latest_bulletin_rows(ballot_rows: DataFrame) -> DataFrame:
    """Raw rows of the latest received bulletin per station, round and office, repeats collapsed."""
    return latest_bulletins_in_place(ballot_rows)


def station_count_conflicts(ballot_rows: DataFrame) -> DataFrame:
    """Station rounds with more than one distinct (eligible, present, absent) text triple."""
    rows = _stations_known(ballot_rows).withColumn("_round", read_int(ROUND))
    triples = (
        rows.where(F.col("_round").isNotNull())
        .select(*STATION, F.col("_round").alias(ROUND), ELIGIBLE, PRESENT, ABSENT)
        .distinct()
    )
    return (
        triples.groupBy(*STATION, ROUND)
        .agg(F.count("*").alias("variants"))
        .where(F.col("variants") > 1)
    )


def bulletin_consistency(ballot_rows: DataFrame) -> DataFrame:
    """Station, round and office bulletins whose votes differ from the voters present."""
    rows = _stations_known(ballot_rows).select(
        *STATION,
        read_int(ROUND).alias(ROUND),
        read_int(OFFICE).alias(OFFICE),
        read_int(VOTES).alias("_votes"),
        read_int(PRESENT).alias("_present"),
    )
    g = (
        rows.where(F.col(ROUND).isNotNull() & F.col(OFFICE).isNotNull())
        .groupBy(*STATION, ROUND, OFFICE)
        .agg(
            F.sum(F.col("_votes").cast("bigint")).alias("votes"),
            F.max("_present").alias("present"),
        )
        .withColumn("difference", F.col("votes") - F.col("present"))
    )
    return g.where(F.col("difference").isNull() | (F.col("difference") != 0))


def invalid_bulletin_times(ballot_rows: DataFrame) -> DataFrame:
    """Bulletins with an unreadable time, closing before opening, or receipt before closing."""
    rows = _stations_known(ballot_rows).withColumn("_round", read_int(ROUND))
    g = (
        rows.where(F.col("_round").isNotNull())
        .groupBy(*STATION, F.col("_round").alias(ROUND), SOURCE_FILE)
        .agg(
            F.min(read_time(OPENED)).alias("opened"),
            F.min(read_time(CLOSED)).alias("closed"),
            F.min(read_time(RECEIVED)).alias("received"),
        )
    )
    o, c, r = F.col("opened"), F.col("closed"), F.col("received")
    reasons = F.array_compact(
        F.array(
            F.when(o.isNull() | c.isNull() | r.isNull(), F.lit("unparsed")),
            F.when(c < o, F.lit("closed_before_open")),
            F.when(r < c, F.lit("received_before_close")),
        )
    )
    return g.withColumn("reasons", reasons).where(F.size("reasons") > 0)


# ---------------------------------------------------------------------------
# DuckDB statements stating what the reports above return.

_STATION_NN = " AND ".join(f"{c} IS NOT NULL" for c in STATION)
_ALL = cols(BALLOT_COLUMNS)

COUNT_PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE {c} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {int_of(c)} IS NULL) AS bad_rows,
       count(*) FILTER (WHERE {int_of(c)} < 0) AS negative_rows
FROM ballot_rows"""
    for c in NUMERIC_COLUMNS
)

QUARANTINE_BAD_ROWS_SQL = f"""
WITH codes AS (SELECT DISTINCT {int_of(OFFICE)} AS code FROM office_codes),
r AS (
  SELECT {_ALL},
    list_filter([
      CASE WHEN coalesce({int_of(ROUND)} IN (1, 2), FALSE) THEN NULL ELSE 'round' END,
      CASE WHEN {int_of(OFFICE)} IN (SELECT code FROM codes WHERE code IS NOT NULL) THEN NULL ELSE 'office' END,
      CASE WHEN {int_of(VOTES)} IS NULL OR {int_of(VOTES)} < 0 THEN 'votes' END,
      CASE WHEN {STATE} IS NULL THEN 'state' END,
      CASE WHEN {CHOICE} IS NULL THEN 'choice' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM ballot_rows
)
SELECT * FROM r WHERE len(reasons) > 0"""

REPEATED_ROWS_SQL = f"""
SELECT {_ALL}, count(*) AS copies FROM ballot_rows GROUP BY ALL HAVING count(*) > 1"""

RESENT_BULLETINS_SQL = f"""
SELECT {cols(STATION)}, {int_of(ROUND)} AS NR_TURNO, count(DISTINCT {SOURCE_FILE}) AS files,
       min({time_of(RECEIVED)}) AS first_received, max({time_of(RECEIVED)}) AS last_received
FROM ballot_rows WHERE {_STATION_NN} AND {int_of(ROUND)} IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT {SOURCE_FILE}) > 1"""

LATEST_BULLETIN_ROWS_SQL = f"""
WITH k AS (
  SELECT *, {int_of(ROUND)} AS rr, {int_of(OFFICE)} AS oo, {time_of(RECEIVED)} AS tt FROM ballot_rows
), w AS (
  SELECT {cols(STATION)}, rr, oo,
         arg_max({SOURCE_FILE}, struct_pack(t := coalesce(tt, TIMESTAMP '0001-01-01'), f := {SOURCE_FILE})) AS winner
  FROM k GROUP BY ALL
)
SELECT DISTINCT {cols('k.' + c for c in BALLOT_COLUMNS)}
FROM k JOIN w ON {' AND '.join(f'k.{c} IS NOT DISTINCT FROM w.{c}' for c in [*STATION, 'rr', 'oo'])}
 AND k.{SOURCE_FILE} = w.winner"""

STATION_COUNT_CONFLICTS_SQL = f"""
SELECT {cols(STATION)}, {int_of(ROUND)} AS NR_TURNO,
       count(DISTINCT ({ELIGIBLE}, {PRESENT}, {ABSENT})) AS variants
FROM ballot_rows WHERE {_STATION_NN} AND {int_of(ROUND)} IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT ({ELIGIBLE}, {PRESENT}, {ABSENT})) > 1"""

BULLETIN_CONSISTENCY_SQL = f"""
WITH g AS (
  SELECT {cols(STATION)}, {int_of(ROUND)} AS NR_TURNO, {int_of(OFFICE)} AS CD_CARGO_PERGUNTA,
         CAST(sum({int_of(VOTES)}) AS BIGINT) AS votes, max({int_of(PRESENT)}) AS present
  FROM ballot_rows
  WHERE {_STATION_NN} AND {int_of(ROUND)} IS NOT NULL AND {int_of(OFFICE)} IS NOT NULL
  GROUP BY ALL
)
SELECT *, votes - present AS difference FROM g WHERE votes IS DISTINCT FROM present OR votes IS NULL"""

INVALID_BULLETIN_TIMES_SQL = f"""
WITH g AS (
  SELECT {cols(STATION)}, {int_of(ROUND)} AS NR_TURNO, {SOURCE_FILE},
         min({time_of(OPENED)}) AS opened, min({time_of(CLOSED)}) AS closed,
         min({time_of(RECEIVED)}) AS received
  FROM ballot_rows WHERE {_STATION_NN} AND {int_of(ROUND)} IS NOT NULL
  GROUP BY ALL
), r AS (
  SELECT *, list_filter([
      CASE WHEN opened IS NULL OR closed IS NULL OR received IS NULL THEN 'unparsed' END,
      CASE WHEN closed < opened THEN 'closed_before_open' END,
      CASE WHEN received < closed THEN 'received_before_close' END], lambda x: x IS NOT NULL) AS reasons
  FROM g
)
SELECT * FROM r WHERE len(reasons) > 0"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM ballot_rows"
