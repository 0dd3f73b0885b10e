"""Re-sent bulletins applied to a published report and to a live tally. All rows are made up for the tests."""

import itertools
import random
from collections import Counter
from datetime import datetime

import pytest

from ballotflow.operators.dedup import latest_bulletins
from ballotflow.plans import deliveries
from ballotflow.plans import indicators as I
from ballotflow.streaming import corrected
from ballotflow.testing import normalised
from tests.rows import BALLOT_SCHEMA, ballots


@pytest.fixture(scope="module")
def rows():
    draw, made = random.Random(2), []
    for section, rnd, state, sent in itertools.product(["1", "2", "3", None], ["1", "02"], ["AC", "SP", None], range(3)):
        if draw.random() < 0.6:
            time = draw.choice([f"0{draw.randrange(6, 9)}/10/2030 1{draw.randrange(10)}:00:00", "later"])
            for choice in draw.sample(["A", "B", "C", None], 3):
                if not (choice == "C" and rnd == "02" and sent < 2):
                    made += [{"NR_TURNO": rnd, "CD_CARGO_PERGUNTA": draw.choice(["1", "1", "1", "3"]), "SG_UF": state, "NR_SECAO": section, "NM_VOTAVEL": choice,
                              "QT_VOTOS": draw.choice(["4", "17", "x", "30"]), "DT_BU_RECEBIDO": time, "source_file": f"{rnd}-{sent}.csv"}] * draw.choice([1, 1, 2])
    return made


def test_deliveries_in_any_order_give_the_deduplicated_report(spark, scratch, rows):
    want = I.runoff_report_deduplicated(ballots(spark, rows))
    files = sorted({r["source_file"] for r in rows})
    for number, parts in enumerate(([files], [files[:2], files[2:3], files[3:]], [[f] for f in reversed(files)])):
        root, so_far = f"{scratch}/{number}", []
        for names in parts:
            so_far += names
            deliveries.apply_delivery(spark, ballots(spark, [r for r in rows if r["source_file"] in names]), root)
            got = deliveries.published_report(spark, root)
            expected = I.runoff_report_deduplicated(ballots(spark, [r for r in rows if r["source_file"] in so_far]))
            assert got.columns == want.columns and normalised(got.collect()) == normalised(expected.collect())
    # The same files again, in other company, change nothing and leave no new version.
    deliveries.apply_delivery(spark, ballots(spark, rows), root)
    assert len(deliveries._versions(spark, root)) == len(files)


def test_stopped_delivery_leaves_the_earlier_report_and_can_be_repeated(spark, tmp_path, rows):
    files = sorted({r["source_file"] for r in rows})
    first, rest = ([r for r in rows if (r["source_file"] == files[0]) == own] for own in (True, False))
    root = str(tmp_path / "p")
    for part in (first, rest):
        deliveries.apply_delivery(spark, ballots(spark, part), root)
    before = normalised(I.runoff_report_deduplicated(ballots(spark, first)).collect())
    (tmp_path / "p" / "00000001" / "report" / "_SUCCESS").unlink()  # as if stopped while the report was written
    assert normalised(deliveries.published_report(spark, root).collect()) == before
    deliveries.apply_delivery(spark, ballots(spark, rest), root)
    assert normalised(deliveries.published_report(spark, root).collect()) == normalised(I.runoff_report_deduplicated(ballots(spark, rows)).collect())


def test_live_tally_takes_back_replaced_votes(spark, scratch, rows):
    def tally(rows):
        votes = Counter()
        for r in rows:
            if r["CD_CARGO_PERGUNTA"] == "1":
                votes[int(r["NR_TURNO"]), r["SG_UF"], r["NM_VOTAVEL"]] += int(r["QT_VOTOS"]) if r["QT_VOTOS"].isdigit() else 0
        return votes

    everything = tally(rows)
    kept = tally([r.asDict() for r in latest_bulletins(ballots(spark, rows)).collect()])
    mixed = random.Random(1).sample(rows, len(rows))
    for i in range(3):
        ballots(spark, mixed[i::3]).repartition(2).write.mode("append").parquet(f"{scratch}/source")
        corrected.live_corrected_tally(spark, f"{scratch}/source", BALLOT_SCHEMA, f"{scratch}/ckpt", f"{scratch}/out", files_per_trigger=1).awaitTermination()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {k: (kept[k], everything[k] - kept[k]) for k in everything} and any(w for _, w in got.values())


def test_a_late_bulletin_changes_the_votes_of_its_station_only(spark):
    columns = "SG_UF string, CD_MUNICIPIO string, NR_ZONA string, NR_SECAO string, round int, file string, received timestamp_ntz, choice string, votes long, a long, b int, new boolean"
    first, later = (datetime(2030, 10, 6, h) for h in (18, 19))
    known = [("AC", "1", None, "1", 1, "x", first, "A", 5, 1, 1, False), ("AC", "1", None, "1", 1, "x", first, "A", 5, 1, 1, False),
             ("AC", "1", None, "1", 1, "y", later, "A", 7, 2, 1, True), ("AC", "1", None, "2", 1, "x", first, "B", 3, 3, 1, True)]
    got = {r.NM_VOTAVEL: (r.votes, r.withdrawn_votes) for r in corrected._changes(spark.createDataFrame(known, columns)).collect()}
    assert got == {"A": (2, 5), "B": (3, 0)}
