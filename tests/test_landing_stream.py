"""Incremental landing ingest: each archive once, the winning copy of a member kept."""

import os

from ballotflow.sources import archives, store
from ballotflow.streaming import landing
from ballotflow.testing import normalised
from tests.rows import ballots
from tests.test_archives import FILE_COLUMNS, csv_bytes, sample_rows, zip_bytes


def _drop(folder, name, data):
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def test_late_winner_replaces_and_late_loser_is_ignored(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    work, ckpt = os.path.join(scratch, "work"), os.path.join(scratch, "ckpt")
    a_rows, b_rows, c_rows = sample_rows("SP", 2), sample_rows("MG", 3), sample_rows("RR", 1)

    def run():
        landing.ingest_landing(spark, folder, work, ckpt).awaitTermination()

    # Wave 1: the copy of same.csv that loses (its archive path sorts first) and another archive.
    _drop(folder, "b_first.zip", zip_bytes({"same.csv": csv_bytes(a_rows), "c.csv": csv_bytes(c_rows)}))
    run()
    # Wave 2: the winning copy arrives later; a broken object is reported, not ingested.
    _drop(folder, "d_last.zip", zip_bytes({"same.csv": csv_bytes(b_rows)}))
    _drop(folder, "e_broken.zip", b"PK\x03\x04 made up for the test: truncated")
    run()
    # Wave 3: a copy from an archive that sorts before the winner arrives last and changes nothing;
    # a later copy of c.csv whose header lacks a required column wins and leaves no c.csv rows.
    _drop(folder, "a_early.zip", zip_bytes({"same.csv": csv_bytes(a_rows)}))
    partial = [c for c in FILE_COLUMNS if c != "CD_CARGO_PERGUNTA"]
    _drop(folder, "f_later.zip", zip_bytes({"c.csv": csv_bytes(c_rows, columns=partial)}))
    run()
    run()

    got = landing.landed_fact(spark, work)
    want = store.ingest_votes(ballots(spark, [dict(r, source_file="x") for r in b_rows]))
    assert got.columns == want.columns
    assert normalised(got.collect()) == normalised(want.collect())
    unreadable = {r.path.rsplit("/", 1)[1] for r in spark.read.parquet(os.path.join(work, "unreadable")).collect()}
    assert unreadable == {"e_broken.zip"}


def test_archives_with_hidden_names_are_ingested_once(spark, scratch):
    folder, work, ckpt = (os.path.join(scratch, x) for x in ("hidden-landing", "hidden-work", "hidden-ckpt"))
    os.makedirs(folder)
    a_rows, b_rows, c_rows = sample_rows("SP", 2), sample_rows("MG", 3), sample_rows("RR", 1)

    def landed():
        landing.ingest_landing(spark, folder, work, ckpt).awaitTermination()
        return normalised(landing.landed_fact(spark, work).collect())

    def wanted(rows):
        return normalised(store.ingest_votes(ballots(spark, [dict(r, source_file="x") for r in rows])).collect())

    _drop(folder, "_x.zip", zip_bytes({"a.csv": csv_bytes(a_rows)}))
    assert landed() == wanted(a_rows)
    _drop(folder, "b.zip", zip_bytes({"a.csv": csv_bytes(b_rows)}))  # sorts after _x.zip, so its copy wins
    _drop(folder, ".y.zip", zip_bytes({"c.csv": csv_bytes(c_rows)}))
    assert landed() == wanted(b_rows + c_rows) == landed()
    listing, _ = archives.landing_listing(spark, folder)
    assert {r.path.rsplit("/", 1)[1] for r in listing.collect()} == {"_x.zip", "b.zip", ".y.zip"}


def test_table_is_empty_before_any_rows_have_landed(spark, scratch):
    folder, work, ckpt = (os.path.join(scratch, x) for x in ("empty-landing", "empty-work", "empty-ckpt"))
    os.makedirs(folder)
    for _ in range(2):
        landing.ingest_landing(spark, folder, work, ckpt).awaitTermination()
        found = landing.landed_fact(spark, work)
        assert found.count() == 0 and found.schema == store.FACT_SCHEMA
        _drop(folder, "broken.zip", b"PK made up for the test: no archive")


def test_a_batch_reads_the_directories_of_its_archives_once(spark, scratch, monkeypatch):
    folder, work, ckpt = (os.path.join(scratch, x) for x in ("once-landing", "once-work", "once-ckpt"))
    os.makedirs(folder)
    _drop(folder, "a.zip", zip_bytes({"a.csv": csv_bytes(sample_rows("SP", 2))}))
    calls, members = [], archives.archive_members
    monkeypatch.setattr(archives, "archive_members", lambda *args: calls.append(args) or members(*args))
    landing.ingest_landing(spark, folder, work, ckpt).awaitTermination()
    assert len(calls) == 1 and landing.landed_fact(spark, work).count() > 0
