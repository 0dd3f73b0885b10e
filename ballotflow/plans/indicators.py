"""Round comparison reports: runoff choices, votes, shares and swings.

Each function takes the raw ballot rows and returns one report. All of them
share the fused plan of :mod:`ballotflow.operators.runoff`: one scan, one
aggregation by region and choice, a join to the (small) finalist set and
window totals per region. ``region`` generalises the state level to any
grouping (municipality, zone, station, or the whole electorate with ``()``),
and ``office`` selects the race (1 president, 3 governor, ``None`` all rows).

Report rules, shared by every variant:

* A choice is a *finalist* when it has a round-2 row anywhere; blank and
  spoiled ballots are ordinary choices, so they count as finalists whenever
  they appear in round 2. A null choice never is one.
* The round-1 share of a region is taken over its finalist pairs only, the
  round-2 share over all its pairs.
* Shares divide first in double precision and are then rounded half up to
  two places; share changes subtract the rounded shares.
* Pairs present in one round only are left out of the swing tables but still
  count in that round's totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotflow.functions import checked_int, percent_of, read_int
from ballotflow.operators import runoff as R
from ballotflow.operators.dedup import latest_bulletins
from ballotflow.operators.ranking import preview, top_n
from ballotflow.operators.votes import office_rows, vote_rows
from ballotflow.plans.quality import LATEST_BULLETIN_ROWS_SQL
from ballotflow.plans.sqltext import cols, int_of, pct
from ballotflow.schema import (
    CHOICE,
    GOVERNOR,
    MUNICIPALITY,
    OFFICE,
    PRESIDENT,
    ROUND,
    SECTION,
    STATE,
    STATION,
    VOTES,
    ZONE,
)

STATE_LEVEL = (STATE,)
MUNICIPALITY_LEVEL = (STATE, MUNICIPALITY)
ZONE_LEVEL = (STATE, ZONE)
STATION_LEVEL = tuple(STATION)
NATIONAL_LEVEL: tuple[str, ...] = ()


def runoff_table(
    ballot_rows: DataFrame,
    region: Sequence[str] = STATE_LEVEL,
    office: int | None = PRESIDENT,
    int_sums: bool = True,
) -> DataFrame:
    """The shared per-(region, choice) table every report here selects from."""
    return R.runoff_pairs(vote_rows(ballot_rows, region, office), region, int_sums=int_sums)


def runoff_choices(ballot_rows: DataFrame, office: int | None = PRESIDENT) -> DataFrame:
    """Distinct choices with a round-2 row, nationally; a null choice is one row."""
    votes = vote_rows(ballot_rows, (), office)
    return votes.where(F.col("round") == 2).select(CHOICE).distinct()


def round1_votes(ballot_rows: DataFrame, region=STATE_LEVEL, office=PRESIDENT) -> DataFrame:
    """Round-1 votes per region and choice, for finalists (blank and spoiled included); a null region is kept."""
    return R.round1_votes(runoff_table(ballot_rows, region, office), region)


def round2_votes(ballot_rows: DataFrame, region=STATE_LEVEL, office=PRESIDENT) -> DataFrame:
    """Round-2 votes per region and choice, every choice; null regions and choices are kept."""
    return R.round2_votes(runoff_table(ballot_rows, region, office), region)


def round1_share(ballot_rows: DataFrame, region=STATE_LEVEL, office=PRESIDENT) -> DataFrame:
    """Each finalist's share of its region's round-1 finalist votes, for known regions."""
    return R.round1_share(runoff_table(ballot_rows, region, office), region)


def round2_share(ballot_rows: DataFrame, region=STATE_LEVEL, office=PRESIDENT) -> DataFrame:
    """Each choice's share of its region's round-2 votes, a null choice included, for known regions."""
    return R.round2_share(runoff_table(ballot_rows, region, office), region)


def vote_swing(ballot_rows: DataFrame, region=STATE_LEVEL, office=PRESIDENT) -> DataFrame:
    """Votes in both rounds and their change, for region and choice pairs present in both."""
    return R.vote_swing(runoff_table(ballot_rows, region, office), region)


def share_swing(ballot_rows: DataFrame, region=STATE_LEVEL, office=PRESIDENT) -> DataFrame:
    """Shares in both rounds and their change in points (rounded shares subtracted)."""
    return R.share_swing(runoff_table(ballot_rows, region, office), region)


def runoff_report(ballot_rows: DataFrame, region=STATE_LEVEL, office=PRESIDENT) -> DataFrame:
    """Flagship report: votes and shares of both rounds and the change in each."""
    return R.runoff_report(runoff_table(ballot_rows, region, office), region)


def runoff_report_all_offices(ballot_rows: DataFrame) -> DataFrame:
    """Debug variant: every office mixed, as when the office filter is left out."""
    return runoff_report(ballot_rows, STATE_LEVEL, office=None)


def governor_runoff_report(ballot_rows: DataFrame) -> DataFrame:
    """The runoff report of the governor race (office 3)."""
    return runoff_report(ballot_rows, STATE_LEVEL, office=GOVERNOR)


def runoff_report_by_municipality(ballot_rows: DataFrame) -> DataFrame:
    """The final report per (state, municipality) and choice."""
    return runoff_report(ballot_rows, MUNICIPALITY_LEVEL)


def runoff_report_by_zone(ballot_rows: DataFrame) -> DataFrame:
    """The final report per (state, zone) and choice."""
    return runoff_report(ballot_rows, ZONE_LEVEL)


def runoff_report_by_station(ballot_rows: DataFrame) -> DataFrame:
    """The final report per polling station and choice."""
    return runoff_report(ballot_rows, STATION_LEVEL)


def runoff_report_deduplicated(ballot_rows: DataFrame) -> DataFrame:
    """The final report over the latest bulletin of each station, exact repeats counted once."""
    return runoff_report(latest_bulletins(office_rows(ballot_rows), columns=[ROUND, OFFICE, STATE, CHOICE, VOTES]))


def runoff_report_by_office(ballot_rows: DataFrame) -> DataFrame:
    """The final report of every office that has a second round, keyed by office, in one pass.

    Each office is its own contest: its finalists are its own round-2
    choices and its shares are taken over its own totals, so the office-1
    rows equal the presidential report and the office-3 rows the governor
    report. Rows whose office code does not read are left out.
    """
    votes = ballot_rows.select(
        read_int(ROUND).alias("round"),
        read_int(OFFICE).alias(OFFICE),
        STATE,
        CHOICE,
        read_int(VOTES).alias("votes"),
    ).where(F.col(OFFICE).isNotNull())
    pairs = R.runoff_pairs(votes, STATE_LEVEL, race=[OFFICE])
    return R.runoff_report(pairs, [OFFICE, STATE])


def runoff_report_national(ballot_rows: DataFrame, office=PRESIDENT) -> DataFrame:
    """The whole electorate as one region, with bigint vote sums."""
    pairs = runoff_table(ballot_rows, NATIONAL_LEVEL, office, int_sums=False)
    return R.runoff_report(pairs, NATIONAL_LEVEL)


def region_totals(ballot_rows: DataFrame, region=STATE_LEVEL, office=PRESIDENT) -> DataFrame:
    """Per round and region, the vote total each share is taken over."""
    return R.region_totals(runoff_table(ballot_rows, region, office), region)


def tally_votes(ballot_rows: DataFrame, office=PRESIDENT) -> DataFrame:
    """Votes by round, state and choice, every choice included.

    Rows whose round does not read form a null-round group. The sum is
    narrowed to int and fails on overflow.
    """
    v = vote_rows(ballot_rows, STATE_LEVEL, office)
    return v.groupBy(F.col("round").alias(ROUND), STATE, CHOICE).agg(
        checked_int(F.sum("votes")).alias("votes")
    )


def top_swings(ballot_rows: DataFrame, n: int = 20) -> DataFrame:
    """The n state and choice pairs with the largest share gain, ranked 1..n."""
    return top_n(
        share_swing(ballot_rows),
        [F.col("share_change").desc_nulls_last(), F.col(STATE).asc(), F.col(CHOICE).asc()],
        n,
    )


def preview_rows(ballot_rows: DataFrame, n: int = 20) -> DataFrame:
    """The first n rows of the final report in state and choice order."""
    return preview(runoff_report(ballot_rows), [STATE, CHOICE], n)


def one_round_choices(ballot_rows: DataFrame) -> DataFrame:
    """State and choice pairs kept in exactly one round, with that round's votes."""
    pairs = runoff_table(ballot_rows)
    kept1 = F.col("in1") & F.col("finalist")
    kept2 = F.col("in2")
    return pairs.where(
        F.col(STATE).isNotNull() & F.col(CHOICE).isNotNull() & (kept1 != kept2)
    ).select(
        STATE,
        CHOICE,
        F.when(kept1, F.lit(1)).otherwise(F.lit(2)).alias(ROUND),
        F.when(kept1, F.col("v1")).otherwise(F.col("v2")).alias("votes"),
    )


def share_total_check(ballot_rows: DataFrame) -> DataFrame:
    """Per round and state: rows, null shares, the exact share sum and its deviation from 100."""
    pairs = runoff_table(ballot_rows)
    s1 = R.round1_share(pairs, STATE_LEVEL).select(
        F.lit(1).alias(ROUND), STATE, F.col("share_1").alias("share")
    )
    s2 = R.round2_share(pairs, STATE_LEVEL).select(
        F.lit(2).alias(ROUND), STATE, F.col("share_2").alias("share")
    )
    total = F.sum("share").cast("decimal(15,2)")
    return (
        s1.unionByName(s2)
        .groupBy(ROUND, STATE)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("share").isNull()).alias("null_shares"),
            F.coalesce(total, F.lit(0).cast("decimal(15,2)")).alias("share_sum"),
        )
        .withColumn("deviation", (F.col("share_sum") - F.lit(100)).cast("decimal(16,2)"))
    )


def round1_share_all_candidates(ballot_rows: DataFrame, office=PRESIDENT) -> DataFrame:
    """Round-1 votes and share of every choice per state, out of all round-1 votes."""
    v = vote_rows(ballot_rows, STATE_LEVEL, office)
    pairs = (
        v.where((F.col("round") == 1) & F.col(STATE).isNotNull())
        .groupBy(STATE, CHOICE)
        .agg(checked_int(F.sum("votes")).alias("votes"))
    )
    total = F.sum(F.col("votes").cast("bigint")).over(Window.partitionBy(STATE))
    return pairs.select(STATE, CHOICE, "votes", percent_of("votes", total).alias("share"))


def candidate_ranking(ballot_rows: DataFrame, office=PRESIDENT) -> DataFrame:
    """National round-1 ranking of every choice by votes, with its share of all round-1 votes.

    The ranking window runs over one row per choice, after the aggregation.
    """
    v = vote_rows(ballot_rows, (), office).where(F.col("round") == 1)
    per_choice = v.groupBy(CHOICE).agg(F.sum(F.col("votes").cast("bigint")).alias("votes"))
    everything = Window.partitionBy()
    ranked = Window.orderBy(F.col("votes").desc_nulls_last())
    return per_choice.select(
        CHOICE,
        "votes",
        percent_of("votes", F.sum("votes").over(everything)).alias("share"),
        F.when(F.col("votes").isNotNull(), F.rank().over(ranked)).cast("int").alias("rank"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements stating what the reports above return.


def _pairs_sql(region: Sequence[str], office: int | None, sum_type: str = "INTEGER") -> str:
    """CTEs ``t`` (per round and pair), ``fin`` (finalists), ``k1``/``k2`` (kept pairs with totals)."""
    keys = [*region, CHOICE]
    office_filter = "TRUE" if office is None else f"{int_of('CD_CARGO_PERGUNTA')} = {office}"
    part = f"PARTITION BY {cols(region)}" if region else ""
    region_nn = " AND ".join(f"{c} IS NOT NULL" for c in region) or "TRUE"
    return f"""
WITH f AS (
  SELECT {int_of(ROUND)} AS rnd, {cols(keys)}, {int_of(VOTES)} AS votes
  FROM ballot_rows WHERE {office_filter}
), t AS (
  SELECT rnd, {cols(keys)}, CAST(sum(votes) AS {sum_type}) AS v
  FROM f WHERE rnd IN (1, 2) GROUP BY rnd, {cols(keys)}
), fin AS (
  SELECT DISTINCT {CHOICE} FROM t WHERE rnd = 2 AND {CHOICE} IS NOT NULL
), k1 AS (
  SELECT {cols(keys)}, v, sum(v) OVER ({part}) AS total FROM t
  WHERE rnd = 1 AND {CHOICE} IN (SELECT {CHOICE} FROM fin)
), k2 AS (
  SELECT {cols(keys)}, v, sum(v) OVER ({part}) AS total FROM t WHERE rnd = 2
), s1 AS (
  SELECT {cols(keys)}, v, {pct('v', 'total')} AS share FROM k1 WHERE {region_nn}
), s2 AS (
  SELECT {cols(keys)}, v, {pct('v', 'total')} AS share FROM k2 WHERE {region_nn}
)"""


def runoff_report_sql(region: Sequence[str] = STATE_LEVEL, office: int | None = PRESIDENT,
                      sum_type: str = "INTEGER") -> str:
    """DuckDB statement of the final report for a region and office, with plain joins."""
    keys = [*region, CHOICE]
    on = " AND ".join(f"a.{c} = b.{c}" for c in keys)
    return _pairs_sql(region, office, sum_type) + f"""
SELECT {cols('a.' + c for c in keys)}, a.v AS votes_1, b.v AS votes_2,
       a.share AS share_1, b.share AS share_2,
       CAST(b.share - a.share AS DECIMAL(6,2)) AS share_change,
       b.v - a.v AS vote_change
FROM s1 a JOIN s2 b ON {on}"""


RUNOFF_REPORT_SQL = runoff_report_sql()
RUNOFF_REPORT_ALL_OFFICES_SQL = runoff_report_sql(office=None)
GOVERNOR_RUNOFF_REPORT_SQL = runoff_report_sql(office=GOVERNOR)
RUNOFF_REPORT_BY_MUNICIPALITY_SQL = runoff_report_sql(MUNICIPALITY_LEVEL)
RUNOFF_REPORT_BY_ZONE_SQL = runoff_report_sql(ZONE_LEVEL)
RUNOFF_REPORT_BY_STATION_SQL = runoff_report_sql(STATION_LEVEL)
RUNOFF_REPORT_NATIONAL_SQL = runoff_report_sql(NATIONAL_LEVEL, sum_type="BIGINT")

RUNOFF_CHOICES_SQL = f"""
SELECT DISTINCT {CHOICE} FROM ballot_rows
WHERE {int_of('CD_CARGO_PERGUNTA')} = 1 AND {int_of(ROUND)} = 2"""

ROUND1_VOTES_SQL = _pairs_sql(STATE_LEVEL, PRESIDENT) + f"""
SELECT {STATE}, {CHOICE}, v AS votes_1 FROM k1"""

ROUND2_VOTES_SQL = _pairs_sql(STATE_LEVEL, PRESIDENT) + f"""
SELECT {STATE}, {CHOICE}, v AS votes_2 FROM k2"""

ROUND1_SHARE_SQL = _pairs_sql(STATE_LEVEL, PRESIDENT) + f"""
SELECT {STATE}, {CHOICE}, share AS share_1 FROM s1"""

ROUND2_SHARE_SQL = _pairs_sql(STATE_LEVEL, PRESIDENT) + f"""
SELECT {STATE}, {CHOICE}, share AS share_2 FROM s2"""

VOTE_SWING_SQL = _pairs_sql(STATE_LEVEL, PRESIDENT) + f"""
SELECT a.{STATE}, a.{CHOICE}, a.v AS votes_1, b.v AS votes_2, b.v - a.v AS vote_change
FROM k1 a JOIN k2 b ON a.{STATE} = b.{STATE} AND a.{CHOICE} = b.{CHOICE}"""

SHARE_SWING_SQL = _pairs_sql(STATE_LEVEL, PRESIDENT) + f"""
SELECT a.{STATE}, a.{CHOICE}, a.share AS share_1, b.share AS share_2,
       CAST(b.share - a.share AS DECIMAL(6,2)) AS share_change
FROM s1 a JOIN s2 b ON a.{STATE} = b.{STATE} AND a.{CHOICE} = b.{CHOICE}"""

REGION_TOTALS_SQL = _pairs_sql(STATE_LEVEL, PRESIDENT) + f"""
SELECT 1 AS NR_TURNO, {STATE}, CAST(sum(v) AS BIGINT) AS total_votes FROM k1 GROUP BY {STATE}
UNION ALL
SELECT 2 AS NR_TURNO, {STATE}, CAST(sum(v) AS BIGINT) AS total_votes FROM k2 GROUP BY {STATE}"""

TALLY_VOTES_SQL = f"""
SELECT {int_of(ROUND)} AS NR_TURNO, {STATE}, {CHOICE},
       CAST(sum({int_of(VOTES)}) AS INTEGER) AS votes
FROM ballot_rows WHERE {int_of('CD_CARGO_PERGUNTA')} = 1
GROUP BY 1, 2, 3"""

TOP_SWINGS_SQL = f"""
WITH s AS ({SHARE_SWING_SQL})
SELECT *, CAST(row_number() OVER (ORDER BY share_change DESC NULLS LAST, {STATE}, {CHOICE}) AS INTEGER) AS rank
FROM s ORDER BY rank LIMIT 20"""

PREVIEW_ROWS_SQL = f"""
WITH s AS ({RUNOFF_REPORT_SQL})
SELECT * FROM s ORDER BY {STATE}, {CHOICE} LIMIT 20"""

ONE_ROUND_CHOICES_SQL = _pairs_sql(STATE_LEVEL, PRESIDENT) + f"""
SELECT {STATE}, {CHOICE}, 1 AS NR_TURNO, v AS votes FROM k1 a
WHERE {STATE} IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM k2 b WHERE b.{STATE} = a.{STATE} AND b.{CHOICE} = a.{CHOICE})
UNION ALL
SELECT {STATE}, {CHOICE}, 2 AS NR_TURNO, v AS votes FROM k2 b
WHERE {STATE} IS NOT NULL AND {CHOICE} IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM k1 a WHERE b.{STATE} = a.{STATE} AND b.{CHOICE} = a.{CHOICE})"""

SHARE_TOTAL_CHECK_SQL = _pairs_sql(STATE_LEVEL, PRESIDENT) + f"""
, u AS (SELECT 1 AS NR_TURNO, {STATE}, share FROM s1
        UNION ALL SELECT 2 AS NR_TURNO, {STATE}, share FROM s2)
SELECT NR_TURNO, {STATE}, count(*) AS rows, count(*) - count(share) AS null_shares,
       CAST(coalesce(sum(share), 0) AS DECIMAL(15,2)) AS share_sum,
       CAST(coalesce(sum(share), 0) - 100 AS DECIMAL(16,2)) AS deviation
FROM u GROUP BY 1, 2"""

ROUND1_SHARE_ALL_CANDIDATES_SQL = f"""
WITH t AS (
  SELECT {STATE}, {CHOICE}, CAST(sum({int_of(VOTES)}) AS INTEGER) AS votes
  FROM ballot_rows
  WHERE {int_of('CD_CARGO_PERGUNTA')} = 1 AND {int_of(ROUND)} = 1 AND {STATE} IS NOT NULL
  GROUP BY 1, 2
)
SELECT {STATE}, {CHOICE}, votes, {pct('votes', f'sum(votes) OVER (PARTITION BY {STATE})')} AS share
FROM t"""

CANDIDATE_RANKING_SQL = f"""
WITH t AS (
  SELECT {CHOICE}, CAST(sum({int_of(VOTES)}) AS BIGINT) AS votes
  FROM ballot_rows
  WHERE {int_of('CD_CARGO_PERGUNTA')} = 1 AND {int_of(ROUND)} = 1
  GROUP BY 1
)
SELECT {CHOICE}, votes, {pct('votes', 'sum(votes) OVER ()')} AS share,
       CAST(CASE WHEN votes IS NOT NULL THEN
         1 + (SELECT count(*) FROM t t2 WHERE t2.votes > t.votes) END AS INTEGER) AS rank
FROM t"""


def _over_latest_bulletins(sql: str) -> str:
    return sql.replace(
        "FROM ballot_rows WHERE", f"FROM ({LATEST_BULLETIN_ROWS_SQL}) AS ballot_rows WHERE", 1
    )


RUNOFF_REPORT_DEDUPLICATED_SQL = _over_latest_bulletins(RUNOFF_REPORT_SQL)


RUNOFF_REPORT_BY_OFFICE_SQL = f"""
WITH f AS (
  SELECT {int_of(ROUND)} AS rnd, {int_of(OFFICE)} AS {OFFICE}, {STATE}, {CHOICE}, {int_of(VOTES)} AS votes
  FROM ballot_rows WHERE {int_of(OFFICE)} IS NOT NULL
), t AS (
  SELECT rnd, {OFFICE}, {STATE}, {CHOICE}, CAST(sum(votes) AS INTEGER) AS v
  FROM f WHERE rnd IN (1, 2) GROUP BY ALL
), fin AS (
  SELECT DISTINCT {OFFICE}, {CHOICE} FROM t WHERE rnd = 2 AND {CHOICE} IS NOT NULL
), k1 AS (
  SELECT t.{OFFICE}, t.{STATE}, t.{CHOICE}, t.v, sum(t.v) OVER (PARTITION BY t.{OFFICE}, t.{STATE}) AS total
  FROM t JOIN fin ON t.{OFFICE} = fin.{OFFICE} AND t.{CHOICE} = fin.{CHOICE} WHERE t.rnd = 1
), k2 AS (
  SELECT {OFFICE}, {STATE}, {CHOICE}, v, sum(v) OVER (PARTITION BY {OFFICE}, {STATE}) AS total FROM t WHERE rnd = 2
), s1 AS (
  SELECT *, {pct('v', 'total')} AS share FROM k1 WHERE {STATE} IS NOT NULL
), s2 AS (
  SELECT *, {pct('v', 'total')} AS share FROM k2 WHERE {STATE} IS NOT NULL
)
SELECT a.{OFFICE}, a.{STATE}, a.{CHOICE}, a.v AS votes_1, b.v AS votes_2, a.share AS share_1, b.share AS share_2,
       CAST(b.share - a.share AS DECIMAL(6,2)) AS share_change, b.v - a.v AS vote_change
FROM s1 a JOIN s2 b ON a.{OFFICE} = b.{OFFICE} AND a.{STATE} = b.{STATE} AND a.{CHOICE} = b.{CHOICE}"""
