"""Seats of a state shared among parties in proportion to their votes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotflow.functions import read_int
from ballotflow.operators.dedup import latest_bulletins
from ballotflow.operators.votes import office_rows
from ballotflow.schema import CHOICE, ROUND, STATE, VOTES

FEDERAL_DEPUTY = 6


def elected_deputies(ballot_rows: DataFrame, office: int = FEDERAL_DEPUTY, seats: int = 8, seats_by_state: dict[str, int] | None = None) -> DataFrame:
    """The elected candidates of ``office`` per state, in the order in which their seats were given.

    Each seat goes to the party with the most votes per seat, counting the one
    to be given, and within it to the candidate with the most votes. So a
    party's n-th candidate stands for its votes divided by n, and a state's
    seats go to the highest of these numbers; no seat needs to wait for the
    one before. ``seats_by_state`` sets the seats of single states.
    """
    rows = latest_bulletins(
        office_rows(ballot_rows, office).where(read_int(ROUND) == 1), columns=[STATE, "NR_PARTIDO", "NR_VOTAVEL", CHOICE, "CD_TIPO_VOTAVEL", VOTES]).select(
        STATE, read_int("NR_PARTIDO").alias("party"), "NR_VOTAVEL", CHOICE, read_int("CD_TIPO_VOTAVEL").alias("kind"),
        read_int(VOTES).cast("bigint").alias("votes")).where(F.col(STATE).isNotNull() & (F.col("party") > 0))
    # One row per number that got votes: small, and the base of both sums.
    numbers = rows.groupBy(STATE, "party", "NR_VOTAVEL").agg(
        F.sum("votes").alias("all"), F.sum(F.when(F.col("kind") == 1, F.col("votes"))).alias("votes"), F.max(F.when(F.col("kind") == 1, F.col(CHOICE))).alias(CHOICE))
    numbers = numbers.withColumn("party_votes", F.sum("all").over(Window.partitionBy(STATE, "party")))
    place = F.row_number().over(Window.partitionBy(STATE, "party").orderBy(F.desc("votes"), "NR_VOTAVEL"))
    able = numbers.where((F.col("votes") > 0) & F.col("NR_VOTAVEL").isNotNull()).withColumn("place", place)
    # A party whose votes read as negative rises with every seat, so it gets all of its seats in a row.
    claim = F.when(F.col("party_votes") > 0, F.col("party_votes") / F.col("place")).otherwise(F.col("party_votes").cast("double"))
    order = Window.partitionBy(STATE).orderBy(F.desc("claim"), F.desc("party_votes"), "party", "place")
    seated = able.withColumn("claim", claim).withColumn("seat", F.row_number().over(order))
    own = [F.when(F.col(STATE) == s, n) for s, n in (seats_by_state or {}).items()]
    return seated.where(F.col("seat") <= F.coalesce(*own, F.lit(seats))).select(
        STATE, F.col("party").alias("NR_PARTIDO"), "NR_VOTAVEL", CHOICE, "votes", "party_votes", "seat")
