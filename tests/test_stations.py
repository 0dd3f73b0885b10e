"""Station panel, projection, and comparison of publications on hand-built rows."""

from decimal import Decimal

from ballotflow.plans import publications, stations
from ballotflow.sources import store
from tests.rows import ballots


def row(section="1", rnd="2", state="AC", choice="A", votes="10", **more):
    return {"NR_TURNO": rnd, "CD_CARGO_PERGUNTA": "1", "SG_UF": state, "NR_SECAO": section, "NM_VOTAVEL": choice, "QT_VOTOS": votes, **more}


def test_panel_takes_the_latest_bulletin_and_repeats_once(spark):
    again = {"source_file": "b_reenvio.csv", "DT_BU_RECEBIDO": "07/10/2030 10:00:00"}
    rows = [row(rnd="1"), row(rnd="1", votes="12", **again), row(rnd="1", votes="12", **again), row(rnd="1", choice=None, votes="x", QT_APTOS="310", **again), row(section=None)]
    got, = stations.station_panel(ballots(spark, rows)).collect()
    assert got.reported_1 and not got.reported_2
    assert (got.aptos_1, got.comparecimento_1, got.aptos_2) == (310, 240, None)
    assert [tuple(x) for x in got.votes_1] == [(None, None), ("A", 12)] and got.votes_2 == []


def test_projection_scales_each_state_to_all_its_voters(spark):
    early, late = {"DT_BU_RECEBIDO": "27/10/2030 17:30:00"}, {"DT_BU_RECEBIDO": "27/10/2030 19:00:00"}
    rows = [row(votes="30", **early), row(choice="B", votes="10", **early), row(section="2", votes="99", QT_APTOS="600", **late),
            row(state="RR", choice="B", votes="60", **early), row(state="SP", choice="B", votes="7", QT_APTOS="0", **early), row(state="TO", choice="C", **late)]
    got = {r.NM_VOTAVEL: tuple(r)[1:] for r in stations.projected_result(ballots(spark, rows)).collect()}
    assert got == {"A": (30, 90.0, 50.0), "B": (77, 90.0, 50.0)}


def test_publications_differ_in_added_removed_and_changed_rows(spark, scratch):
    both = lambda choice, *votes, **more: [row(rnd=str(r + 1), choice=choice, votes=v, **more) for r, v in enumerate(votes)]
    versions = {"old": both("A", "1", "3") + both("B", "1", "1") + both("A", "5", "5", state="RR"),
                "new": both("A", "1", "3") + both("C", "1", "1") + both("A", "5", "6", state="RR")}
    for name, rows in versions.items():
        store.publish_results(spark, ballots(spark, rows), f"{scratch}/{name}")
    got = {(r.SG_UF, r.NM_VOTAVEL): r for r in publications.compare_publications(spark, f"{scratch}/old", f"{scratch}/new").collect()}
    assert {k: r.change for k, r in got.items()} == {("AC", "B"): "removed", ("AC", "C"): "added", ("RR", "A"): "changed"}
    assert (got["RR", "A"].votes_2_before, got["RR", "A"].votes_2_after, got["RR", "A"].share_1_after) == (5, 6, Decimal("100.00"))
    assert publications.compare_publications(spark, f"{scratch}/old", f"{scratch}/old").count() == 0
