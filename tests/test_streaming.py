"""Streaming queries: restarts resume, and the final table equals the batch report."""

import os

from ballotflow.plans import indicators as I
from ballotflow.plans import quality
from ballotflow.streaming import live
from ballotflow.testing import normalised
from tests.rows import BALLOT_SCHEMA, ballots, edge_rows


def _arrive(spark, scratch, query, rows, waves=3, read=None):
    source, ckpt, out = (os.path.join(scratch, n) for n in ("source", "ckpt", "out"))
    parts = [rows[i::waves] for i in range(waves)]
    for part in parts:
        ballots(spark, part).write.mode("append").parquet(source)
        query(spark, source, BALLOT_SCHEMA, ckpt, out).awaitTermination()
    # A restart with nothing new changes nothing.
    query(spark, source, BALLOT_SCHEMA, ckpt, out).awaitTermination()
    return read(spark, out) if read else spark.read.parquet(out)


def test_live_tally_equals_batch(spark, scratch):
    rows = edge_rows()
    got = _arrive(spark, scratch, live.live_tally, rows)
    want = I.tally_votes(ballots(spark, rows))
    assert got.columns == want.columns
    assert normalised(got.collect()) == normalised(want.collect())


def test_live_runoff_report_equals_batch(spark, scratch):
    rows = edge_rows()
    got = _arrive(spark, scratch, live.live_runoff_report, rows[::-1])
    want = I.runoff_report(ballots(spark, rows))
    assert normalised(got.collect()) == normalised(want.collect())


def test_stream_distinct_rows(spark, scratch):
    rows = edge_rows()
    rows = rows + rows[:5]  # exact copies arriving in other batches
    got = _arrive(spark, scratch, live.distinct_rows, rows)
    want = ballots(spark, rows).distinct()
    assert normalised(got.collect()) == normalised(want.collect())
    assert got.count() == len(edge_rows())


def test_hourly_receipts_counts_late_rows(spark, scratch):
    rows = [dict(r, DT_BU_RECEBIDO=f"06/10/2030 {17 + i % 3}:05:00", NR_SECAO=str(i % 4)) for i, r in enumerate(edge_rows())]
    rows.append(dict(rows[0], DT_BU_RECEBIDO="06/10/2030 17:59:59"))
    got = _arrive(spark, scratch, live.hourly_receipts, rows, read=live.hourly_receipts_table)
    totals = {(r.SG_UF, str(r.window_start)): (r.rows, r.stations) for r in got.collect()}
    expect = {}
    for r in rows:
        if r["SG_UF"] is None:
            continue
        key = (r["SG_UF"], "2030-10-06 " + r["DT_BU_RECEBIDO"][11:13] + ":00:00")
        n, st = expect.get(key, (0, set()))
        st.add(r["NR_SECAO"])
        expect[key] = (n + 1, st)
    assert totals == {k: (n, len(st)) for k, (n, st) in expect.items()}


def test_hourly_receipts_log_has_one_file_per_hour_and_batch(spark, scratch):
    rows = [dict(edge_rows()[0], DT_BU_RECEBIDO=f"06/10/2030 {17 + i % 2}:05:00", NR_SECAO=str(i)) for i in range(40)]
    ballots(spark, rows).write.parquet(f"{scratch}/source")
    live.hourly_receipts(spark, f"{scratch}/source", BALLOT_SCHEMA, f"{scratch}/ckpt", f"{scratch}/out").awaitTermination()
    assert len(spark.read.parquet(f"{scratch}/out_log").inputFiles()) == 2
    assert sorted((r.rows, r.stations) for r in live.hourly_receipts_table(spark, f"{scratch}/out").collect()) == [(20, 20), (20, 20)]


def test_row_digest_tells_all_rows_apart(spark):
    rows = [("a", "b"), ("ab", ""), ("", "ab"), ("ab", None), (None, "ab"), ("-", None), (None, None), ("1:a", "b"), ("a", "1:b"), ("é", "-"), ("", "")]
    found = spark.createDataFrame(rows + rows, "x string, y string").select(live.row_digest(["x", "y"]).alias("d")).distinct()
    assert found.count() == len(rows)


def test_distinct_rows_sql_constant_is_plain():
    assert "DISTINCT" in quality.DISTINCT_ROWS_SQL
