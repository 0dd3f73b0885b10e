"""Who led the national count when each bulletin arrived."""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotflow.functions import read_int, read_time
from ballotflow.operators.dedup import latest_bulletins
from ballotflow.operators.votes import office_rows
from ballotflow.schema import CHOICE, RECEIVED, ROUND, STATION, VOTES
from ballotflow.tables import reliable_checkpoint


def _leaders(counted: pd.DataFrame) -> pd.DataFrame:
    """The leader before and after every second of one hour, from what was counted before the hour and in each second."""
    named = counted[counted["choice"].notna()]
    times = np.sort(counted["received"].dropna().unique())
    table = named.assign(at=np.where(named["received"].isna(), 0, np.searchsorted(times, named["received"]) + 1))
    choices = sorted(table["choice"].unique())
    votes, known = np.zeros((2, len(times) + 1, len(choices)), np.int64)
    place = np.searchsorted(np.array(choices, dtype=object), table["choice"].to_numpy(dtype=object)) if choices else np.zeros(0, int)
    np.add.at(votes, (table["at"], place), table["votes"])
    np.add.at(known, (table["at"], place), 1)
    votes, known = votes.cumsum(axis=0), known.cumsum(axis=0) > 0
    leader, lead = np.full(len(votes), None, dtype=object), np.zeros(len(votes), np.int64)
    for i in range(len(votes)):
        own = np.flatnonzero(known[i])
        if len(own):
            order = own[np.argsort(-votes[i, own], kind="stable")]  # names ascend, so ties go to the first
            leader[i] = choices[order[0]]
            lead[i] = votes[i, order[0]] - (votes[i, order[1]] if len(order) > 1 else 0)
    return pd.DataFrame({"round": counted["round"].iloc[0], "received": times, "leader_before": leader[:-1], "lead_before": lead[:-1],
                         "leader_after": leader[1:], "lead_after": lead[1:]})


def lead_at_receipt(ballot_rows: DataFrame) -> DataFrame:
    """For every presidential bulletin, the leader of its round's national count just before and after its receipt, and the lead.

    The count is cut into hours. What was counted before an hour is summed per
    choice, and the seconds within it are then followed in one group, so that
    no group grows with the number of bulletins.
    """
    known = reduce(and_, [F.col(c).isNotNull() for c in STATION])
    rows = latest_bulletins(office_rows(ballot_rows).where(known & read_int(ROUND).isin(1, 2)), columns=[*STATION, ROUND, CHOICE, RECEIVED, VOTES])
    choices = rows.groupBy(*STATION, read_int(ROUND).alias("round"), F.col(CHOICE).alias("choice")).agg(
        F.coalesce(F.sum(read_int(VOTES).cast("bigint")), F.lit(0)).alias("votes"), F.max(read_time(RECEIVED)).alias("received"))
    bulletins = reliable_checkpoint(choices.groupBy(*STATION, "round").agg(
        F.max("received").alias("received"), F.collect_list(F.struct("choice", "votes")).alias("choices")).where("received is not null"))

    seconds = bulletins.select("round", "received", F.inline("choices")).groupBy("round", "received", "choice").agg(F.sum("votes").alias("votes"))
    seconds = reliable_checkpoint(seconds.withColumn("hour", F.date_trunc("hour", F.col("received"))))
    # Hours with receipts, numbered: few, however many bulletins there are.
    hours = seconds.select("round", "hour").distinct().withColumn("number", F.row_number().over(Window.partitionBy("round").orderBy("hour")))
    by_choice = Window.partitionBy("round", "choice").orderBy("number")
    hourly = seconds.where("choice is not null").groupBy("round", "hour", "choice").agg(F.sum("votes").alias("votes")).join(hours, ["round", "hour"])
    last = hours.groupBy("round").agg(F.max("number").alias("last"))
    # A choice's sum stays the same until the next hour in which it gets votes.
    until = F.coalesce(F.lead("number").over(by_choice), F.col("last"))
    before = (hourly.join(last, "round").select("round", "choice", F.sum("votes").over(by_choice).alias("votes"), "number", until.alias("until"))
              .where(F.col("number") < F.col("until"))
              .select("round", "choice", "votes", F.explode(F.sequence(F.col("number") + 1, F.col("until"))).alias("number"))
              .join(hours, ["round", "number"]).select("round", "hour", F.lit(None).cast("timestamp_ntz").alias("received"), "choice", "votes"))
    leaders = seconds.select("round", "hour", "received", "choice", "votes").unionByName(before).groupBy("round", "hour").applyInPandas(
        _leaders, "round int, received timestamp_ntz, leader_before string, lead_before long, leader_after string, lead_after long")
    return bulletins.join(leaders, ["round", "received"]).select(
        F.col("round").alias(ROUND), *STATION, F.col("received").cast("timestamp").alias("received"), "leader_before", "lead_before", "leader_after", "lead_after")
