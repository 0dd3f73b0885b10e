"""Leaders per region and round, and the largest municipal swings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotflow.operators.ranking import leaders, top_n
from ballotflow.operators.votes import vote_rows
from ballotflow.plans import indicators as I
from ballotflow.plans.sqltext import cols, int_of
from ballotflow.schema import CHOICE, MUNICIPALITY, ROUND, STATE, VOTES


def _winners(ballot_rows: DataFrame, region: list[str]) -> DataFrame:
    v = vote_rows(ballot_rows, region)
    nn = F.col(CHOICE).isNotNull()
    for c in region:
        nn = nn & F.col(c).isNotNull()
    totals = (
        v.where(F.col("round").isin(1, 2) & nn)
        .groupBy(F.col("round").alias(ROUND), *region, CHOICE)
        .agg(F.sum(F.col("votes").cast("bigint")).alias("votes"))
        .where(F.col("votes").isNotNull())
    )
    return leaders(totals, [ROUND, *region], CHOICE, "votes")


def state_winners(ballot_rows: DataFrame) -> DataFrame:
    """Leading choice and runner-up per state and round, with the margin in votes."""
    return _winners(ballot_rows, [STATE])


def municipality_winners(ballot_rows: DataFrame) -> DataFrame:
    """Leading choice and runner-up per municipality and round."""
    return _winners(ballot_rows, [STATE, MUNICIPALITY])


def top_municipality_swings(ballot_rows: DataFrame, n: int = 20) -> DataFrame:
    """The n municipality and choice pairs with the largest share gain, ranked 1..n."""
    order = [
        F.col("share_change").desc_nulls_last(),
        F.col(STATE).asc(),
        F.col(MUNICIPALITY).asc(),
        F.col(CHOICE).asc(),
    ]
    return top_n(I.runoff_report_by_municipality(ballot_rows), order, n)


def _winners_sql(region):
    nn = " AND ".join(f"{c} IS NOT NULL" for c in [*region, CHOICE])
    return f"""
WITH t AS (
  SELECT {int_of(ROUND)} AS NR_TURNO, {cols(region)}, {CHOICE},
         CAST(sum({int_of(VOTES)}) AS BIGINT) AS votes
  FROM ballot_rows
  WHERE {int_of('CD_CARGO_PERGUNTA')} = 1 AND {int_of(ROUND)} IN (1, 2) AND {nn}
  GROUP BY ALL HAVING sum({int_of(VOTES)}) IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY NR_TURNO, {cols(region)} ORDER BY votes DESC, {CHOICE}) AS pos FROM t
)
SELECT a.NR_TURNO, {cols('a.' + c for c in region)}, a.{CHOICE} AS winner, a.votes AS winner_votes,
       b.{CHOICE} AS runner_up, b.votes AS runner_up_votes, a.votes - b.votes AS margin
FROM r a LEFT JOIN r b ON b.pos = 2 AND a.NR_TURNO = b.NR_TURNO
  AND {' AND '.join(f'a.{c} = b.{c}' for c in region)}
WHERE a.pos = 1"""


STATE_WINNERS_SQL = _winners_sql([STATE])
MUNICIPALITY_WINNERS_SQL = _winners_sql([STATE, MUNICIPALITY])

TOP_MUNICIPALITY_SWINGS_SQL = f"""
WITH s AS ({I.RUNOFF_REPORT_BY_MUNICIPALITY_SQL})
SELECT *, CAST(row_number() OVER (ORDER BY share_change DESC NULLS LAST, {STATE}, {MUNICIPALITY}, {CHOICE}) AS INTEGER) AS rank
FROM s ORDER BY rank LIMIT 20"""
