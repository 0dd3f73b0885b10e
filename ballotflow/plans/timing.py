"""Arrival of result bulletins: reporting progress, delays and late stations.

A station's receipt in a round is the earliest parsed ``DT_BU_RECEBIDO`` of
its presidential rows, its closing the earliest parsed ``DT_ENCERRAMENTO``.
Times are read as timestamps without zone, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotflow.functions import percent_of, read_int, read_time
from ballotflow.operators.votes import office_rows
from ballotflow.plans.sqltext import cols, int_of, pct, time_of
from ballotflow.schema import CHOICE, CLOSED, RECEIVED, ROUND, STATE, STATION, VOTES
from ballotflow.tables import reliable_checkpoint


def station_times(ballot_rows: DataFrame) -> DataFrame:
    """Per station and round (1 or 2): ``received`` and ``closed``, earliest parsed values."""
    nn = F.lit(True)
    for c in STATION:
        nn = nn & F.col(c).isNotNull()
    rows = office_rows(ballot_rows).where(nn).withColumn("_round", read_int(ROUND))
    return (
        rows.where(F.col("_round").isin(1, 2))
        .groupBy(*STATION, F.col("_round").alias(ROUND))
        .agg(F.min(read_time(RECEIVED)).alias("received"), F.min(read_time(CLOSED)).alias("closed"))
    )


def _delay_seconds() -> F.Column:
    return F.expr("timestampdiff(SECOND, closed, received)")


def reporting_progress(ballot_rows: DataFrame) -> DataFrame:
    """Stations reporting per state, round and hour of receipt, with the running total."""
    per_hour = (
        station_times(ballot_rows)
        .where(F.col("received").isNotNull())
        .groupBy(ROUND, STATE, F.date_trunc("hour", "received").cast("timestamp_ntz").alias("hour"))
        .agg(F.count("*").alias("new_stations"))
    )
    w = Window.partitionBy(ROUND, STATE).orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return per_hour.withColumn("reported_stations", F.sum("new_stations").over(w))


def receipt_delay_by_state(ballot_rows: DataFrame, hours: float = 24) -> DataFrame:
    """Mean and largest delay from closing to receipt per state and round, and late stations."""
    st = station_times(ballot_rows).where(F.col("received").isNotNull() & F.col("closed").isNotNull())
    secs = _delay_seconds()
    return (
        st.withColumn("_delay", secs)
        .groupBy(ROUND, STATE)
        .agg(
            F.count("*").alias("stations"),
            F.avg(F.col("_delay") / 60.0).alias("mean_delay_minutes"),
            F.max(F.col("_delay") / 60.0).alias("max_delay_minutes"),
            F.count_if(F.col("_delay") > F.lit(hours * 3600.0)).alias("late_stations"),
        )
    )


def late_bulletins(ballot_rows: DataFrame, hours: float = 24) -> DataFrame:
    """Stations whose bulletin arrived more than ``hours`` after closing."""
    st = station_times(ballot_rows).where(F.col("received").isNotNull() & F.col("closed").isNotNull())
    secs = _delay_seconds()
    return st.where(secs > F.lit(hours * 3600.0)).select(
        *STATION, ROUND, "closed", "received", (secs / 3600.0).alias("delay_hours")
    )


_STATION_TIMES_SQL = f"""
WITH st AS (
  SELECT {cols(STATION)}, {int_of(ROUND)} AS NR_TURNO,
         min({time_of(RECEIVED)}) AS received, min({time_of(CLOSED)}) AS closed
  FROM ballot_rows
  WHERE {int_of('CD_CARGO_PERGUNTA')} = 1 AND {int_of(ROUND)} IN (1, 2)
    AND {' AND '.join(f'{c} IS NOT NULL' for c in STATION)}
  GROUP BY ALL
)"""

REPORTING_PROGRESS_SQL = _STATION_TIMES_SQL + f"""
, h AS (
  SELECT NR_TURNO, {STATE}, date_trunc('hour', received) AS hour, count(*) AS new_stations
  FROM st WHERE received IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(new_stations) OVER (PARTITION BY NR_TURNO, {STATE} ORDER BY hour) AS BIGINT) AS reported_stations
FROM h"""

RECEIPT_DELAY_BY_STATE_SQL = _STATION_TIMES_SQL + f"""
SELECT NR_TURNO, {STATE}, count(*) AS stations,
       avg(date_diff('second', closed, received) / 60.0) AS mean_delay_minutes,
       max(date_diff('second', closed, received) / 60.0) AS max_delay_minutes,
       count(*) FILTER (WHERE date_diff('second', closed, received) > 24 * 3600) AS late_stations
FROM st WHERE received IS NOT NULL AND closed IS NOT NULL GROUP BY ALL"""

LATE_BULLETINS_SQL = _STATION_TIMES_SQL + f"""
SELECT {cols(STATION)}, NR_TURNO, closed, received,
       date_diff('second', closed, received) / 3600.0 AS delay_hours
FROM st WHERE received IS NOT NULL AND closed IS NOT NULL
  AND date_diff('second', closed, received) > 24 * 3600"""

HOURLY_RECEIPTS_SQL = f"""
WITH r AS (
  SELECT {STATE}, {cols(STATION[1:])}, {time_of(RECEIVED)} AS t FROM ballot_rows
)
SELECT {STATE}, date_trunc('hour', t) AS window_start, date_trunc('hour', t) + INTERVAL 1 HOUR AS window_end,
       count(*) AS rows, count(DISTINCT ({cols(STATION)})) AS stations
FROM r WHERE t IS NOT NULL AND {STATE} IS NOT NULL GROUP BY ALL"""


def count_timeline(ballot_rows: DataFrame) -> DataFrame:
    """Every choice's national votes, share and place after each hour of receipts, per presidential round.

    Votes are summed per hour first; what follows works on one row per round,
    hour and choice. A choice appears from the first hour that received it.
    """
    # The rows of an hour share the text of its date and hour, which is read once per hour.
    hour = F.when(read_time(RECEIVED).isNotNull(), F.substring(RECEIVED, 1, 13))
    rows = office_rows(ballot_rows).where(F.col(CHOICE).isNotNull()).select(
        read_int(ROUND).alias(ROUND), hour.alias("hour"), CHOICE, read_int(VOTES).cast("bigint").alias("votes"))
    hourly = rows.where(F.col(ROUND).isin(1, 2)).groupBy(ROUND, "hour", CHOICE).agg(F.sum("votes").alias("votes")).where("hour is not null")
    hourly = reliable_checkpoint(hourly.withColumn("hour", read_time(F.concat("hour", F.lit(":00:00"))).cast("timestamp")))
    hours = hourly.select(ROUND, "hour").distinct()
    first = hourly.groupBy(ROUND, CHOICE).agg(F.min("hour").alias("first"))
    so_far = Window.partitionBy(ROUND, CHOICE).orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    running = first.join(hours, ROUND).where("hour >= first").join(hourly, [ROUND, "hour", CHOICE], "left").select(
        ROUND, "hour", CHOICE, F.coalesce(F.sum("votes").over(so_far), F.lit(0)).alias("votes"))
    at_hour = Window.partitionBy(ROUND, "hour")
    return running.withColumn("total", F.sum("votes").over(at_hour)).select(
        ROUND, "hour", CHOICE, "votes", percent_of("votes", "total").alias("share"), F.rank().over(at_hour.orderBy(F.desc("votes"))).alias("place"))


COUNT_TIMELINE_SQL = f"""
WITH r AS (
  SELECT {int_of(ROUND)} AS {ROUND}, date_trunc('hour', {time_of(RECEIVED)}) AS hour, {CHOICE}, {int_of(VOTES)} AS v
  FROM ballot_rows
  WHERE {int_of('CD_CARGO_PERGUNTA')} = 1 AND {int_of(ROUND)} IN (1, 2) AND {CHOICE} IS NOT NULL AND {time_of(RECEIVED)} IS NOT NULL
), h AS (SELECT DISTINCT {ROUND}, hour FROM r
), c AS (
  SELECT h.{ROUND}, h.hour, r.{CHOICE}, CAST(coalesce(sum(r.v), 0) AS BIGINT) AS votes
  FROM h JOIN (SELECT {ROUND}, hour, {CHOICE}, sum(v) AS v FROM r GROUP BY ALL) r ON r.{ROUND} = h.{ROUND} AND r.hour <= h.hour
  GROUP BY ALL
), t AS (SELECT {ROUND}, hour, sum(votes) AS total FROM c GROUP BY ALL)
SELECT c.{ROUND}, CAST(c.hour AS TIMESTAMP) AS hour, c.{CHOICE}, c.votes, {pct('c.votes', 't.total')} AS share,
       CAST(1 + (SELECT count(*) FROM c o WHERE o.{ROUND} = c.{ROUND} AND o.hour = c.hour AND o.votes > c.votes) AS INTEGER) AS place
FROM c JOIN t ON t.{ROUND} = c.{ROUND} AND t.hour = c.hour"""
