"""Polling stations side by side, and what the stations counted so far tell about the rest."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotflow.functions import read_int, read_time
from ballotflow.operators.dedup import latest_bulletins
from ballotflow.operators.votes import office_rows
from ballotflow.schema import CHOICE, ELIGIBLE, MERGED, PRESENT, RECEIVED, ROUND, SECTION, STATE, STATION, VOTES
from ballotflow.tables import reliable_checkpoint


def station_panel(ballot_rows: DataFrame) -> DataFrame:
    """One row per known station with both presidential rounds: voter counts, and votes per choice.

    Only the latest bulletin of each station and round counts, exact repeats
    once. Choices are sorted by name, null first; a round without rows has an
    empty list.
    """
    known = reduce(and_, [F.col(c).isNotNull() for c in STATION])
    rows = latest_bulletins(office_rows(ballot_rows).where(known & read_int(ROUND).isin(1, 2)), columns=[*STATION, ROUND, CHOICE, ELIGIBLE, PRESENT, VOTES])
    choices = rows.groupBy(*STATION, read_int(ROUND).alias("round"), CHOICE).agg(
        F.max(read_int(ELIGIBLE)).alias("aptos"),
        F.max(read_int(PRESENT)).alias("comparecimento"),
        F.sum(read_int(VOTES).cast("bigint")).alias("votes"),
    )
    columns = []
    for r in (1, 2):
        own = F.col("round") == r
        columns += [
            F.max(own).alias(f"reported_{r}"),
            *[F.max(F.when(own, F.col(c))).alias(f"{c}_{r}") for c in ("aptos", "comparecimento")],
            F.sort_array(F.collect_list(F.when(own, F.struct(F.col(CHOICE).alias("choice"), "votes")))).alias(f"votes_{r}"),
        ]
    return choices.groupBy(*STATION).agg(*columns)


def missing_bulletins(ballot_rows: DataFrame) -> DataFrame:
    """Stations that reported in one presidential round only, and the station that took each in, if one did.

    A station is taken in by one of the same zone whose rows of the missing
    round list it as merged.
    """
    known = reduce(and_, [F.col(c).isNotNull() for c in STATION])
    rows = office_rows(ballot_rows).where(known & read_int(ROUND).isin(1, 2)).select(
        *STATION, read_int(ROUND).alias("round"), read_int(ELIGIBLE).alias("voters"), MERGED)
    single = (rows.groupBy(*STATION).agg(F.min("round").alias("first"), F.max("round").alias("last"), F.max("voters").alias("voters"))
              .where("first = last").select(*STATION, (3 - F.col("first")).alias("missing_round"), "voters", read_int(SECTION).alias("number")))
    zone = [c for c in STATION if c != SECTION]
    took_in = (rows.where(F.col(MERGED).isNotNull()).select(*STATION, "round", MERGED).distinct()
               .select(*zone, F.col("round").alias("missing_round"), F.col(SECTION).alias("merged_into"), F.explode(F.split(MERGED, ",")).alias("listed"))
               .groupBy(*zone, "missing_round", read_int("listed").alias("number")).agg(F.min("merged_into").alias("merged_into")))
    return single.join(took_in, [*zone, "missing_round", "number"], "left").select(*STATION, "missing_round", "voters", "merged_into")


def _projection(ballot_rows: DataFrame, until: str, rnd: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stations with their voters, the states' factors, and the rows counted ``until`` then."""
    rows = office_rows(ballot_rows).where((read_int(ROUND) == rnd) & F.col(STATE).isNotNull())
    in_time = F.coalesce(read_time(RECEIVED) <= F.lit(until).cast("timestamp_ntz"), F.lit(False))
    stations = rows.groupBy(*STATION).agg(
        F.coalesce(F.max(read_int(ELIGIBLE)), F.lit(0)).cast("bigint").alias("voters"), F.max(in_time).alias("counted"))
    states = stations.groupBy(STATE).agg(F.sum("voters").alias("all"), F.sum(F.when(F.col("counted"), F.col("voters"))).alias("counted"))
    factors = states.where("counted > 0").select(STATE, (F.col("all") / F.col("counted")).alias("factor"))
    return stations, factors, latest_bulletins(rows.where(in_time), columns=[*STATION, CHOICE, VOTES])


def _projected(votes: DataFrame, factors: DataFrame) -> DataFrame:
    """The national result from the counted ``votes`` per state and choice."""
    result = votes.join(factors, STATE, "left").groupBy(CHOICE).agg(
        F.sum("votes").alias("counted_votes"), F.coalesce(F.sum(F.col("votes") * F.col("factor")), F.lit(0.0)).alias("projected_votes"))
    # One row per choice is left here, so a single window over all of them is small.
    total = F.sum("projected_votes").over(Window.partitionBy())
    return result.withColumn("projected_share", F.try_divide(F.col("projected_votes") * 100, total))


def projected_result(ballot_rows: DataFrame, until: str = "2030-10-27 18:00:00", rnd: int = 2) -> DataFrame:
    """National result of a presidential round, projected from the bulletins received ``until`` then.

    Each state's counted votes are scaled by the eligible voters of all its
    stations over those of its counted stations. States without counted
    voters add nothing to the projection.
    """
    _, factors, counted = _projection(ballot_rows, until, rnd)
    return _projected(counted.where(F.col(CHOICE).isNotNull()).groupBy(STATE, CHOICE).agg(_vote_sum()), factors)


def _vote_sum() -> Column:
    return F.coalesce(F.sum(read_int(VOTES).cast("bigint")), F.lit(0)).alias("votes")


def projection_margins(ballot_rows: DataFrame, until: str = "2030-10-27 18:00:00", rnd: int = 2) -> DataFrame:
    """``NM_VOTAVEL, projected_share, margin``: the 95 percent margin of error, in points, of each share of :func:`projected_result`.

    Counted stations are taken as a sample of their state's stations, each
    compared with what its number of voters lets expect. For a share p the
    squared differences of a state are a - 2pb + p^2 c, where only a and b
    depend on the choice and are 0 where it got no votes. So the stations are
    summed once, before p is known, and c is one number for the whole country.
    """
    stations, factors, rows = _projection(ballot_rows, until, rnd)
    votes = reliable_checkpoint(rows.groupBy(*STATION, CHOICE).agg(_vote_sum()))
    same_station = [F.col(f"x.{c}").eqNullSafe(F.col(f"y.{c}")) for c in STATION]
    totals = votes.groupBy(*STATION).agg(F.coalesce(F.sum(F.when(F.col(CHOICE).isNotNull(), F.col("votes"))), F.lit(0)).alias("total"))
    counted = reliable_checkpoint(totals.alias("x").join(stations.alias("y"), same_station).select("x.*", "y.voters"))

    def products(**pairs) -> list[Column]:
        """Exact sums of products, as numbers may fill 32 bits."""
        return [F.sum(F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")).cast("double").alias(k) for k, (a, b) in pairs.items()]

    states = (counted.groupBy(STATE).agg(F.count("*").alias("n"), F.sum("total").cast("double").alias("t"), F.sum("voters").cast("double").alias("w"),
                                         *products(tt=("total", "total"), tw=("total", "voters"), ww=("voters", "voters")))
              .join(stations.groupBy(STATE).agg(F.count("*").alias("stations")), STATE).join(factors, STATE)
              .withColumn("weight", F.when(F.col("n") > 1, (1 - F.col("n") / F.col("stations")) * F.col("n") / (F.col("n") - 1) * F.col("factor") ** 2).otherwise(0.0)))
    states = reliable_checkpoint(states)
    both = [F.col(f"v.{c}").eqNullSafe(F.col(f"s.{c}")) for c in STATION]
    own = (votes.where(F.col(CHOICE).isNotNull()).alias("v").join(counted.alias("s"), both).select(f"v.{STATE}", CHOICE, "votes", "total", "voters")
           .groupBy(STATE, CHOICE).agg(F.sum("votes").alias("votes"), *products(vv=("votes", "votes"), vt=("votes", "total"), vw=("votes", "voters"))))
    own = reliable_checkpoint(own)
    v, t, w = F.col("votes") / F.col("w"), F.col("t") / F.col("w"), F.col("ww")
    parts = own.join(states, STATE).groupBy(CHOICE).agg(
        F.sum(F.col("weight") * (F.col("vv") - 2 * v * F.col("vw") + v * v * w)).alias("a"),
        F.sum(F.col("weight") * (F.col("vt") - t * F.col("vw") - v * F.col("tw") + v * t * w)).alias("b"))
    c = states.agg(F.sum(F.col("weight") * (F.col("tt") - 2 * t * F.col("tw") + t * t * w))).first()[0] or 0.0
    p = F.col("projected_share") / 100
    spread = F.greatest(F.coalesce("a", F.lit(0.0)) - 2 * p * F.coalesce("b", F.lit(0.0)) + p * p * F.lit(float(c)), F.lit(0.0))
    result = _projected(own.select(STATE, CHOICE, "votes"), factors).withColumn("total", F.sum("projected_votes").over(Window.partitionBy()))
    return result.join(parts, CHOICE, "left").select(
        CHOICE, "projected_share", F.when(F.col("projected_share").isNotNull(), F.try_divide(196 * F.sqrt(spread), F.col("total"))).alias("margin"))
