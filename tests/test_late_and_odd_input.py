"""Late files, unreadable times and reports whose groups have little or no spread."""

import os
import time
from decimal import Decimal

from pyspark.sql import functions as F

from ballotflow.functions import read_time
from ballotflow.plans import estimates
from ballotflow.streaming import live
from tests.rows import ballots


def test_time_with_a_letter_in_it_is_null(spark):
    texts = ["0d/10/2030 18:00:00", "06/10/2030 18:00:00", "31/02/2030 18:00:00", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] is None for r in rows.select(read_time("t")).collect()] == [True, False, True, True]


def test_stream_reads_files_much_older_than_the_newest(spark, scratch):
    folder = f"{scratch}/rows"
    for day in (0, 10):
        spark.range(5).withColumn("day", F.lit(day)).coalesce(1).write.mode("append").parquet(folder)
        for name in os.listdir(folder):
            if name.endswith(".parquet") and day == 0:
                old = time.time() - 10 * 86_400
                os.utime(f"{folder}/{name}", (old, old))
    seen = []
    stream = live.ballot_stream(spark, folder, "id long, day int", files_per_trigger=1)
    query = (stream.writeStream.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True)
             .foreachBatch(lambda batch, _: seen.extend(r.day for r in batch.collect())).start())
    query.awaitTermination()
    assert sorted(seen) == [0] * 5 + [10] * 5


def station(section, rnd="1", present="240", votes=None, **more):
    return [{"NR_TURNO": rnd, "CD_CARGO_PERGUNTA": "1", "SG_UF": "AC", "CD_MUNICIPIO": "1", "NR_ZONA": "9", "NR_SECAO": str(section), "QT_APTOS": "300",
             "QT_COMPARECIMENTO": present, "NM_VOTAVEL": name, "QT_VOTOS": str(n), **more} for name, n in (votes or {"A": 100, "B": 140}).items()]


def test_regression_over_a_tiny_spread(spark):
    rows = []
    for s, a in enumerate((500_000, 500_001, 500_002)):
        for rnd in "12":
            rows += station(s, rnd=rnd, votes={"A": a, "B": 1_000_000 - a})
    got = {r.NM_VOTAVEL: r for r in estimates.round_share_regression(ballots(spark, rows)).collect()}
    assert abs(got["A"].slope - 1) < 1e-6


def test_every_state_is_in_the_sampled_estimate(spark):
    rows = [r for state in ("AC", "RR", "SP") for rnd in "12" for r in station(1, rnd=rnd, SG_UF=state)]
    assert {r.SG_UF for r in estimates.sampled_runoff_estimate(ballots(spark, rows)).collect()} == {"AC", "RR", "SP"}
