"""Totals over every office: votes per office and per party."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotflow.functions import percent_of, point_change, read_int
from ballotflow.plans.sqltext import int_of, pct
from ballotflow.schema import GOVERNOR, MUNICIPALITY, OFFICE, OFFICE_LABEL, PARTY, PRESIDENT, ROUND, STATE, VOTES
from ballotflow.tables import broadcast_if_small

# Largest office lookup broadcast to the tasks; a larger one is shuffle-joined.
MAX_LOOKUP_ROWS = 100_000


def votes_by_office(ballot_rows: DataFrame, office_codes: DataFrame) -> DataFrame:
    """Votes and rows per office, round and state, labelled from the office lookup.

    The aggregation runs first; the label lookup (a list of a handful of
    offices) is broadcast onto the aggregated rows after its size is checked.
    """
    g = ballot_rows.groupBy(
        read_int(OFFICE).alias(OFFICE), read_int(ROUND).alias(ROUND), STATE
    ).agg(
        F.sum(read_int(VOTES).cast("bigint")).alias("votes"),
        F.count("*").alias("rows"),
    )
    labels = office_codes.select(read_int(OFFICE).alias("_code"), F.col(OFFICE_LABEL)).where(
        F.col("_code").isNotNull()
    )
    labels = broadcast_if_small(labels, MAX_LOOKUP_ROWS)
    return g.join(labels, g[OFFICE] == labels["_code"], "left").select(
        OFFICE, OFFICE_LABEL, ROUND, STATE, "votes", "rows"
    )


def party_votes_by_state(ballot_rows: DataFrame) -> DataFrame:
    """Votes per office, round, state and party text, candidate and party-list votes together."""
    return ballot_rows.groupBy(
        read_int(OFFICE).alias(OFFICE), read_int(ROUND).alias(ROUND), STATE, PARTY
    ).agg(F.sum(read_int(VOTES).cast("bigint")).alias("votes"))


VOTES_BY_OFFICE_SQL = f"""
WITH g AS (
  SELECT {int_of(OFFICE)} AS code, {int_of(ROUND)} AS NR_TURNO, {STATE},
         CAST(sum({int_of(VOTES)}) AS BIGINT) AS votes, count(*) AS rows
  FROM ballot_rows GROUP BY 1, 2, 3
)
SELECT g.code AS {OFFICE}, o.{OFFICE_LABEL}, g.NR_TURNO, g.{STATE}, g.votes, g.rows
FROM g LEFT JOIN office_codes o ON {int_of('o.' + OFFICE)} = g.code"""

PARTY_VOTES_BY_STATE_SQL = f"""
SELECT {int_of(OFFICE)} AS {OFFICE}, {int_of(ROUND)} AS NR_TURNO, {STATE}, {PARTY},
       CAST(sum({int_of(VOTES)}) AS BIGINT) AS votes
FROM ballot_rows GROUP BY 1, 2, 3, 4"""


def split_ticket_by_municipality(ballot_rows: DataFrame) -> DataFrame:
    """Per municipality and party, its round-1 share for president against its share for governor.

    Compares parties that run for both offices in a state, in municipalities
    that voted for both. The rows are aggregated once; a party without votes
    in a municipality still has its row there.
    """
    party, office, place = "NR_PARTIDO", F.col("office"), [STATE, MUNICIPALITY]
    names = {"president": PRESIDENT, "governor": GOVERNOR}
    rows = ballot_rows.select(
        *place, read_int(party).alias(party), read_int(OFFICE).alias("office"), read_int(ROUND).alias("round"), read_int(VOTES).cast("bigint").alias("votes"))
    rows = rows.where((F.col("round") == 1) & office.isin(PRESIDENT, GOVERNOR) & (F.col(party) > 0) & F.col(STATE).isNotNull() & F.col(MUNICIPALITY).isNotNull())
    votes = rows.groupBy(*place, party).agg(*[
        f for name, code in names.items() for f in (
            F.sum(F.when(office == code, F.coalesce("votes", F.lit(0)))).alias(name), F.max(office == code).alias(f"has_{name}"))])
    in_both = [F.max(f"has_{name}").alias(f"has_{name}") for name in names]
    places = votes.groupBy(*place).agg(*[F.sum(name).alias(f"all_{name}") for name in names], *in_both).where("has_president and has_governor")
    parties = votes.groupBy(STATE, party).agg(*in_both).where("has_president and has_governor").select(STATE, party)
    found = places.drop("has_president", "has_governor").join(parties, STATE).join(votes, [*place, party], "left")
    found = found.select(
        *place, party, *[F.coalesce(name, F.lit(0)).alias(f"{name}_votes") for name in names], *[f"all_{name}" for name in names])
    share = {name: percent_of(f"{name}_votes", f"all_{name}") for name in names}
    return found.select(
        *place, party, *[f"{name}_votes" for name in names], *[share[name].alias(f"{name}_share") for name in names],
        point_change(share["governor"], share["president"]).alias("share_gap"))


SPLIT_TICKET_BY_MUNICIPALITY_SQL = f"""
WITH r AS (
  SELECT {STATE}, {MUNICIPALITY}, {int_of('NR_PARTIDO')} AS NR_PARTIDO, {int_of(OFFICE)} AS office, {int_of(VOTES)} AS v
  FROM ballot_rows
  WHERE {int_of(ROUND)} = 1 AND {int_of(OFFICE)} IN (1, 3) AND {int_of('NR_PARTIDO')} > 0 AND {STATE} IS NOT NULL AND {MUNICIPALITY} IS NOT NULL
), m AS (
  SELECT {STATE}, {MUNICIPALITY}, sum(v) FILTER (WHERE office = 1) AS p, sum(v) FILTER (WHERE office = 3) AS g
  FROM r GROUP BY ALL HAVING count(DISTINCT office) = 2
), q AS (SELECT {STATE}, NR_PARTIDO FROM r GROUP BY ALL HAVING count(DISTINCT office) = 2
), x AS (
  SELECT m.{STATE}, m.{MUNICIPALITY}, q.NR_PARTIDO, m.p, m.g,
    CAST(coalesce(sum(r.v) FILTER (WHERE r.office = 1), 0) AS BIGINT) AS president_votes,
    CAST(coalesce(sum(r.v) FILTER (WHERE r.office = 3), 0) AS BIGINT) AS governor_votes
  FROM m JOIN q ON q.{STATE} = m.{STATE}
  LEFT JOIN r ON r.{STATE} = m.{STATE} AND r.{MUNICIPALITY} = m.{MUNICIPALITY} AND r.NR_PARTIDO = q.NR_PARTIDO
  GROUP BY ALL
)
SELECT {STATE}, {MUNICIPALITY}, NR_PARTIDO, president_votes, governor_votes,
       {pct('president_votes', 'p')} AS president_share, {pct('governor_votes', 'g')} AS governor_share,
       CAST({pct('president_votes', 'p')} - {pct('governor_votes', 'g')} AS DECIMAL(6,2)) AS share_gap
FROM x"""
