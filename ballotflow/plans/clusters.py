"""Municipalities grouped by how they voted.

k-means with several starts at once: each pass over the municipalities serves
all starts, and only sums per start and cluster leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotflow.functions import read_int
from ballotflow.operators.votes import office_rows
from ballotflow.schema import CHOICE, MUNICIPALITY, ROUND, STATE, VOTES
from ballotflow.tables import reliable_checkpoint

STARTS = 12
MOST_PASSES = 100


def vote_profiles(ballot_rows: DataFrame) -> DataFrame:
    """``SG_UF, CD_MUNICIPIO, x``: each choice's share of the municipality's round-1 votes, choices in the order of their names."""
    votes = (office_rows(ballot_rows).where((read_int(ROUND) == 1) & F.col(STATE).isNotNull() & F.col(MUNICIPALITY).isNotNull() & F.col(CHOICE).isNotNull())
             .groupBy(STATE, MUNICIPALITY, CHOICE).agg(F.coalesce(F.sum(read_int(VOTES).cast("bigint")), F.lit(0)).alias("votes")))
    votes = reliable_checkpoint(votes)
    choices = F.array(*(F.lit(r[0]) for r in votes.select(CHOICE).distinct().orderBy(CHOICE).collect()))  # the names on the ballot
    by_choice = F.map_from_entries(F.collect_list(F.struct(CHOICE, "votes")))
    totals = votes.groupBy(STATE, MUNICIPALITY).agg(F.sum("votes").alias("all"), by_choice.alias("own")).where(F.col("all") > 0)
    share = F.transform(choices, lambda c: F.coalesce(F.try_element_at("own", c), F.lit(0)) / F.col("all"))
    return totals.select(STATE, MUNICIPALITY, share.alias("x"))


def _squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of points (rows) to the centres of each start: point, start, cluster."""
    return ((x[:, None, None] - centres) ** 2).sum(axis=3)


def _seeds(points: DataFrame, k: int, starts: int, length: int) -> np.ndarray:
    """Centres for every start, drawn one by one, a point the likelier the farther it is from those already drawn.

    Fewer than ``k`` distinct points give as many centres. Drawing one of all
    points by weight is taking the least of exponential times with these rates.
    """
    centres = np.zeros((starts, 0, length))
    for turn in range(k):
        def draw(batches: Iterator[pd.DataFrame], centres=centres, turn=turn) -> Iterator[pd.DataFrame]:
            for batch in batches:
                x = np.stack(batch["x"].to_numpy())
                rate = _squares(x, centres).min(axis=2) if turn else np.ones((len(x), starts))
                wait = np.stack([np.random.default_rng([turn, h & 0xFFFFFFFF]).exponential(size=starts) for h in batch["h"]])
                wait = np.where(rate > 1e-18, wait / np.maximum(rate, 1e-18), np.inf)
                first = wait.argmin(axis=0)
                yield pd.DataFrame({"start": range(starts), "wait": wait[first, range(starts)], "x": list(x[first])})

        found = points.mapInPandas(draw, "start int, wait double, x array<double>").where("wait < double('Infinity')")
        drawn = found.groupBy("start").agg(F.min(F.struct("wait", "x")).alias("next")).orderBy("start").collect()
        if not drawn:
            break
        centres = np.concatenate([centres, np.array([r.next.x for r in drawn])[:, None]], axis=1)
    return centres


def _pass(points: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The means of all clusters, and each start's summed squared distances; an empty cluster moves to the farthest point."""
    starts, k, length = centres.shape

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["x"].to_numpy())
            squares = _squares(x, centres)
            nearest, least = squares.argmin(axis=2), squares.min(axis=2)
            rows = []
            for s in range(starts):
                far = least[:, s].argmax()
                for c in np.unique(nearest[:, s]):
                    own = nearest[:, s] == c
                    rows.append((s, c, own.sum(), least[own, s].sum(), x[own].sum(axis=0), least[far, s], x[far]))
            yield pd.DataFrame(rows, columns=["start", "cluster", "n", "cost", "sums", "distance", "farthest"])

    schema = "start int, cluster int, n long, cost double, sums array<double>, distance double, farthest array<double>"
    found = points.mapInPandas(add, schema).groupBy("start", "cluster").agg(
        F.sum("n").alias("n"), F.sum("cost").alias("cost"), F.array(*(F.sum(F.col("sums")[i]) for i in range(length))).alias("sums"),
        F.max(F.struct("distance", "farthest")).alias("far")).collect()
    means, cost, filled = np.zeros_like(centres), np.zeros(starts), np.zeros((starts, k), dtype=bool)
    for r in found:
        means[r.start, r.cluster], filled[r.start, r.cluster] = np.array(r.sums) / r.n, True
        cost[r.start] += r.cost
    for s, c in zip(*np.nonzero(~filled), strict=True):
        means[s, c] = max((r.far for r in found if r.start == s), key=lambda far: far.distance).farthest
        cost[s] = np.inf
    return means, cost


def municipality_clusters(ballot_rows: DataFrame, k: int = 5, starts: int = STARTS) -> DataFrame:
    """``SG_UF, CD_MUNICIPIO, cluster, distance``: municipalities in ``k`` groups with similar round-1 votes for president.

    Each municipality weighs the same. ``distance`` is that to the mean of its
    cluster. Municipalities without votes are left out; fewer than ``k``
    different profiles make as many clusters.
    """
    points = reliable_checkpoint(vote_profiles(ballot_rows).withColumn("h", F.xxhash64(STATE, MUNICIPALITY)))
    first = points.select(F.size("x").alias("n")).first()
    if first is None:
        return points.select(STATE, MUNICIPALITY, F.lit(1).alias("cluster"), F.lit(0.0).alias("distance"))
    centres = _seeds(points, k, starts, first.n)
    for _ in range(MOST_PASSES):
        means, cost = _pass(points, centres)
        settled = np.isfinite(cost).all() and np.abs(means - centres).max() < 1e-9
        centres = means
        if settled:
            break
    best = centres[cost.argmin()]
    to_centres = [F.sqrt(F.aggregate(F.zip_with("x", F.array(*map(F.lit, c.tolist())), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, b: a + b)) for c in best]
    nearest = F.array_min(F.array(*(F.struct(d.alias("distance"), F.lit(i + 1).alias("cluster")) for i, d in enumerate(to_centres))))
    return points.select(STATE, MUNICIPALITY, nearest.alias("own")).select(STATE, MUNICIPALITY, "own.cluster", "own.distance")
