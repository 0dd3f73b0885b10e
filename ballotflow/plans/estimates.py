"""Statistical views across stations: round-to-round regression and a sampled estimate."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotflow.operators import runoff as R
from ballotflow.operators.votes import vote_rows
from ballotflow.schema import BLANK, CHOICE, SPOILED, STATE, STATION
from ballotflow.tables import broadcast_if_small, reliable_checkpoint

#: States that may be broadcast.
MOST_STATES = 100_000


def _known_votes(ballot_rows: DataFrame) -> DataFrame:
    """``(round, *station, choice, votes)`` of every row of both rounds, for known stations."""
    v = vote_rows(ballot_rows, STATION)
    nn = F.lit(True)
    for c in STATION:
        nn = nn & F.col(c).isNotNull()
    return v.where(nn & F.col("round").isin(1, 2)).withColumn("votes", F.col("votes").cast("bigint"))


def _station_votes(ballot_rows: DataFrame) -> DataFrame:
    """The votes of :func:`_known_votes`, summed per round, station and choice."""
    return _known_votes(ballot_rows).groupBy("round", *STATION, CHOICE).agg(F.sum("votes").alias("votes"))


def round_share_regression(ballot_rows: DataFrame) -> DataFrame:
    """Least-squares line of a finalist's round-2 station share on its round-1 share, per state.

    Points are the stations whose vote totals are positive in both rounds.
    The fit is computed from sufficient statistics (n, sums of x, y, x², y²,
    xy) gathered by aggregation: a station where the finalist got no vote
    is the point (0, 0), which adds to n only, so no station-by-finalist grid
    is ever built. Finalists are the named round-2 choices (blank and spoiled
    excluded); every state with qualifying stations has a row for each, with
    null slope, intercept and r2 where a finalist's points have no spread.
    """
    sv = _station_votes(ballot_rows)
    totals = sv.groupBy(*STATION).agg(
        F.sum(F.when(F.col("round") == 1, F.col("votes"))).alias("t1"),
        F.sum(F.when(F.col("round") == 2, F.col("votes"))).alias("t2"),
    ).where((F.col("t1") > 0) & (F.col("t2") > 0))
    n_state = totals.groupBy(STATE).agg(F.count("*").alias("stations"))
    finalists = (
        sv.where((F.col("round") == 2) & F.col(CHOICE).isNotNull() & ~F.col(CHOICE).isin(BLANK, SPOILED))
        .select(CHOICE)
        .distinct()
    )
    cv = (
        sv.join(finalists, CHOICE, "left_semi")
        .groupBy(*STATION, CHOICE)
        .agg(
            F.sum(F.when(F.col("round") == 1, F.col("votes"))).alias("c1"),
            F.sum(F.when(F.col("round") == 2, F.col("votes"))).alias("c2"),
        )
    )
    pts = cv.join(totals, STATION, "inner").select(
        STATE,
        CHOICE,
        (F.coalesce(F.col("c1"), F.lit(0)) / F.col("t1")).alias("x"),
        (F.coalesce(F.col("c2"), F.lit(0)) / F.col("t2")).alias("y"),
    )
    sums = pts.groupBy(STATE, CHOICE).agg(
        F.count("*").cast("double").alias("k"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.var_pop("x").alias("sxx"),
        F.var_pop("y").alias("syy"),
        F.covar_pop("x", "y").alias("sxy"),
        F.min("x").alias("low_x"),
        F.max("x").alias("high_x"),
        F.min("y").alias("low_y"),
        F.max("y").alias("high_y"),
    )
    # Every state with qualifying stations gets a row for every finalist, also
    # one without any vote there: the finalist names (a handful) are spread
    # over the per-state rows, and missing sums are zeros.
    names = [r[CHOICE] for r in finalists.orderBy(CHOICE).collect()]
    if not names:
        return n_state.select(
            STATE,
            F.lit(None).cast("string").alias(CHOICE),
            "stations",
            *[F.lit(None).cast("double").alias(c) for c in ("slope", "intercept", "r2")],
        ).where(F.lit(False))
    grid = n_state.select(STATE, "stations", F.explode(F.array(*[F.lit(n) for n in names])).alias(CHOICE))
    s = grid.join(sums, [STATE, CHOICE], "left").select(
        STATE,
        CHOICE,
        "stations",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("k", "mx", "my", "sxx", "syy", "sxy", "low_x", "high_x", "low_y", "high_y")],
    )
    n = F.col("stations").cast("double")
    k = F.col("k")
    # The n - k stations without a vote for the finalist are points at (0, 0).
    apart = k * (n - k) / n
    vxx = k * F.col("sxx") + apart * F.col("mx") * F.col("mx")
    vyy = k * F.col("syy") + apart * F.col("my") * F.col("my")
    vxy = k * F.col("sxy") + apart * F.col("mx") * F.col("my")

    def varies(axis: str) -> F.Column:
        return F.col(f"high_{axis}") > F.when(k < n, F.lit(0.0)).otherwise(F.col(f"low_{axis}"))

    spread = varies("x") & varies("y")
    slope = vxy / vxx
    return s.select(
        STATE,
        CHOICE,
        "stations",
        F.when(spread, slope).alias("slope"),
        F.when(spread, (F.col("my") - slope * F.col("mx")) * k / n).alias("intercept"),
        F.when(spread, vxy * vxy / (vxx * vyy)).alias("r2"),
    )


def sampled_runoff_estimate(ballot_rows: DataFrame, fraction: float = 0.1, least: int = 30, seed: int = 7) -> DataFrame:
    """Per state and runoff choice, both rounds' votes and shares estimated from sampled stations.

    Stations are drawn by a Bernoulli sample on a hash of the station key
    (the same station is in or out for both rounds, and a rerun draws the
    same sample). A state's chance is ``fraction``, or more where that would
    draw fewer than ``least`` stations, so every state is estimated; a state of
    up to ``least`` stations is taken whole. Votes are scaled up by the inverse of the state's realised
    sampling rate; shares are taken over the sampled rows with the report's
    rules (round 1 over finalists only).
    """
    v = vote_rows(ballot_rows, [*STATION])
    nn = F.lit(True)
    for c in STATION:
        nn = nn & F.col(c).isNotNull()
    v = v.where(nn)
    u = F.pmod(F.xxhash64(*STATION, F.lit(seed)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    stations = reliable_checkpoint(v.select(*STATION).distinct().select(STATE, u.alias("_u")))
    # Joins by state would put all stations of a large one into one task, so the few rows per state are broadcast.
    chance = reliable_checkpoint(stations.groupBy(STATE).agg(F.count("*").alias("stations")).withColumn(
        "chance", F.greatest(F.lit(fraction), F.lit(float(least)) / F.col("stations"))))
    rate = reliable_checkpoint(stations.join(broadcast_if_small(chance, MOST_STATES), STATE).groupBy(STATE, "stations", "chance").agg(
        F.count(F.when(F.col("_u") < F.col("chance"), 1)).alias("sampled_stations")))
    sampled = v.join(broadcast_if_small(rate, MOST_STATES), STATE).where(u < F.col("chance")).select("round", STATE, CHOICE, "votes")
    pairs = R.runoff_pairs(sampled, [STATE], int_sums=False)
    rep = R.runoff_report(pairs, [STATE])
    scale = F.col("stations") / F.col("sampled_stations")
    return rep.join(rate, STATE).select(
        STATE,
        CHOICE,
        "sampled_stations",
        "stations",
        F.round(F.col("votes_1") * scale).cast("bigint").alias("votes_1_est"),
        F.round(F.col("votes_2") * scale).cast("bigint").alias("votes_2_est"),
        F.col("share_1").alias("share_1_est"),
        F.col("share_2").alias("share_2_est"),
        F.col("share_change").alias("share_change_est"),
    )




TRANSFER_SCHEMA = T.StructType(
    [
        T.StructField(STATE, T.StringType()),
        T.StructField("from_choice", T.StringType()),
        T.StructField("to_choice", T.StringType()),
        T.StructField("transfer_share", T.DoubleType()),
        T.StructField("stations", T.LongType()),
        T.StructField("determined", T.BooleanType()),
    ]
)


def vote_transfer_matrix(ballot_rows: DataFrame) -> DataFrame:
    """Per state, the estimated share of each round-1 choice's voters going to each round-2 choice.

    Ecological regression over stations: a station's round-2 shares are
    modelled as its round-1 shares times a transfer matrix, fitted by least
    squares per state, each station weighted by its round-1 votes. Each task
    accumulates the normal equations (XᵀX and XᵀY per state) of its stations
    with numpy and emits one row per state; Spark sums those partial matrices
    per state, and each state's small system is then solved in a grouped
    pandas step, clipped at zero and normalised so every round-1 choice's
    voters sum to one. No task ever holds more than its own partition of
    stations. Stations need positive totals in both rounds.

    Only choices with votes in the state have rows. Where its stations are too
    few or too alike to tell the choices apart, ``determined`` is false and
    the shares are null.
    """
    names = (
        vote_rows(ballot_rows, ())
        .where(F.col("round").isin(1, 2) & F.col(CHOICE).isNotNull())
        .groupBy("round")
        .agg(F.sort_array(F.collect_set(CHOICE)).alias("names"))
    )
    # The two lists of ballot choices are the only values brought to the
    # driver: they name the columns of the per-station share vectors.
    listed = {r["round"]: list(r["names"]) for r in names.collect()}
    ones, twos = listed.get(1, []), listed.get(2, [])
    if not ones or not twos:
        return ballot_rows.sparkSession.createDataFrame([], TRANSFER_SCHEMA)
    k1, k2 = len(ones), len(twos)
    # Summed in one step, so that tasks hold a row per station and not one per station and choice.
    wide = _known_votes(ballot_rows).groupBy(*STATION).agg(
        *[F.sum(F.when((F.col("round") == 1) & (F.col(CHOICE) == n), F.col("votes"))).alias(f"a{i}") for i, n in enumerate(ones)],
        *[F.sum(F.when((F.col("round") == 2) & (F.col(CHOICE) == n), F.col("votes"))).alias(f"b{j}") for j, n in enumerate(twos)],
    )
    t1 = sum(F.coalesce(F.col(f"a{i}"), F.lit(0)) for i in range(k1))
    t2 = sum(F.coalesce(F.col(f"b{j}"), F.lit(0)) for j in range(k2))
    xs = [f"x{i}" for i in range(k1)]
    ys = [f"y{j}" for j in range(k2)]
    shares = wide.where((t1 > 0) & (t2 > 0)).select(
        STATE,
        t1.cast("double").alias("weight"),
        *[(F.coalesce(F.col(f"a{i}"), F.lit(0)) / t1).alias(xs[i]) for i in range(k1)],
        *[(F.coalesce(F.col(f"b{j}"), F.lit(0)) / t2).alias(ys[j]) for j in range(k2)],
    )

    def partial_sums(batches):
        acc: dict = {}
        for pdf in batches:
            for state, g in pdf.groupby(STATE, sort=False):
                x = g[xs].to_numpy(dtype=float)
                both = np.hstack([x, g[ys].to_numpy(dtype=float)])
                n, sums = acc.get(state, (0, 0.0))
                acc[state] = (n + len(g), sums + (x * g[["weight"]].to_numpy()).T @ both)
        for state, (n, sums) in acc.items():
            yield pd.DataFrame({STATE: [state], "n": [n], "sums": [np.ravel(sums).tolist()]})

    partials = shares.mapInPandas(partial_sums, f"{STATE} string, n long, sums array<double>")
    # One row per state and matrix cell; n is carried on every cell of a partial.
    summed = partials.select(STATE, "n", F.posexplode("sums").alias("pos", "v")).groupBy(STATE, "pos").agg(F.sum("v").alias("v"), F.sum("n").alias("n"))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        state, n = pdf[STATE].iloc[0], int(pdf["n"].iloc[0])
        sums = pdf.sort_values("pos")["v"].to_numpy().reshape(k1, k1 + k2)
        rows = np.flatnonzero(np.diag(sums) > 0)
        columns = np.flatnonzero(sums[:, k1:].sum(axis=0) > 0)
        xtx, xty = sums[np.ix_(rows, rows)], sums[np.ix_(rows, k1 + columns)]
        # Scaled to a unit diagonal, so that a choice with few votes isn't taken for one that can't be told apart.
        scale = np.sqrt(np.diag(xtx))
        determined = n >= len(rows) and np.linalg.matrix_rank(xtx / np.outer(scale, scale), tol=1e-9, hermitian=True) == len(rows)
        beta = np.full(xty.shape, np.nan)
        if determined:
            beta = np.clip(np.linalg.solve(xtx, xty), 0.0, None)
            total = beta.sum(axis=1, keepdims=True)
            beta = np.divide(beta, total, out=np.full_like(beta, np.nan), where=total > 0)
        out = [(state, ones[i], twos[j], None if np.isnan(b) else float(b), n, determined)
               for i, row in zip(rows, beta, strict=True) for j, b in zip(columns, row, strict=True)]
        return pd.DataFrame(out, columns=TRANSFER_SCHEMA.fieldNames())

    return summed.groupBy(STATE).applyInPandas(solve, TRANSFER_SCHEMA)
