"""Turnout sketches: small summaries of stations that are stored once and merged for any region.

A sketch row covers one electoral zone, round and hour of receipt. It holds a
distinct-count sketch of the stations received then and a quantile sketch of
their turnout. New deliveries only add rows; a report over any region or span
of hours merges the sketches and never reads ballot rows again.

A station whose bulletin is re-sent in another hour is in both hours' rows: it
counts once among the stations, and once for each hour in the quantiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotflow.functions import read_int, read_time
from ballotflow.operators.votes import office_rows
from ballotflow.schema import ELIGIBLE, MUNICIPALITY, PRESENT, RECEIVED, ROUND, STATE, STATION, ZONE

#: Size of a distinct-count sketch as a power of two; 12 gives a standard error of 1.6 percent.
COUNT_BITS = 12
#: Size of a quantile sketch; 400 gives a rank error of 0.7 percent.
QUANTILE_SIZE = 400


def station_sketches(ballot_rows: DataFrame) -> DataFrame:
    """One row per round, zone and hour of receipt: the sketches ``stations`` and ``turnout``.

    Rows without a complete station key or a readable round have no part.
    Bulletins without a readable receipt time have a null ``hour``. Stations
    without positive eligible voters and a count of those present are left
    out of ``turnout``.
    """
    complete = F.lit(True)
    for c in STATION:
        complete = complete & F.col(c).isNotNull()
    hour = F.date_trunc("hour", read_time(RECEIVED)).cast("timestamp_ntz")
    counts = (
        office_rows(ballot_rows).where(complete)
        .groupBy(*STATION, read_int(ROUND).alias(ROUND), hour.alias("hour"))
        .agg(F.max(read_int(ELIGIBLE)).alias("eligible"), F.max(read_int(PRESENT)).alias("present"))
        .where(F.col(ROUND).isin(1, 2))
    )
    turnout = F.when(F.col("eligible") > 0, F.col("present") / F.col("eligible") * 100.0)
    return counts.groupBy(ROUND, STATE, MUNICIPALITY, ZONE, "hour").agg(
        F.hll_sketch_agg(F.xxhash64(*STATION), F.lit(COUNT_BITS)).alias("stations"),
        F.kll_sketch_agg_double(turnout, F.lit(QUANTILE_SIZE)).alias("turnout"),
    )


def turnout_from_sketches(sketches: DataFrame, region: Sequence[str] = (STATE,)) -> DataFrame:
    """Per round and ``region``: about how many stations reported, and their median and 90th percentile of turnout.

    ``region`` may be any columns of the sketch rows, the hour included, or
    none for the whole country. Restrict the sketch rows first for a span of hours.
    """
    merged = sketches.groupBy(ROUND, *region).agg(
        F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("approx_stations"),
        F.kll_merge_agg_double("turnout", F.lit(QUANTILE_SIZE)).alias("_turnout"),
    )

    def quantile(rank: float):
        return F.when(F.kll_sketch_get_n_double("_turnout") > 0, F.kll_sketch_get_quantile_double("_turnout", F.lit(rank)))

    return merged.select(ROUND, *region, "approx_stations", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))
