"""Regression, transfer matrix, sampled estimate and anomalies on hand-built stations."""

import numpy as np
import pytest

from ballotflow.plans import estimates
from ballotflow.plans import indicators as I
from ballotflow.testing import normalised
from tests.rows import ballots


def station_rows(n_stations=12, seed=3):
    """Invented stations: two finalists plus blank ballots, in two rounds."""
    rng = np.random.default_rng(seed)
    rows = []
    for s in range(n_stations):
        a1, b1, c1 = (int(x) for x in rng.integers(5, 100, 3))
        # Round 2: A keeps its voters and gets 30% of C's; B gets the rest.
        a2, b2 = a1 + int(0.3 * c1), b1 + c1 - int(0.3 * c1)
        for rnd, votes in (("1", {"A": a1, "B": b1, "C": c1}), ("2", {"A": a2, "B": b2})):
            for name, v in votes.items():
                rows.append({"NR_TURNO": rnd, "CD_CARGO_PERGUNTA": "1", "SG_UF": "AC", "NR_SECAO": str(s),
                             "NM_VOTAVEL": name, "QT_VOTOS": str(v)})
    return rows


def test_regression_matches_numpy(spark):
    rows = station_rows()
    got = {r.NM_VOTAVEL: r for r in estimates.round_share_regression(ballots(spark, rows)).collect()}
    assert set(got) == {"A", "B"}
    for c in ("A", "B"):
        xs, ys = [], []
        for s in range(12):
            t1 = sum(int(r["QT_VOTOS"]) for r in rows if r["NR_SECAO"] == str(s) and r["NR_TURNO"] == "1")
            t2 = sum(int(r["QT_VOTOS"]) for r in rows if r["NR_SECAO"] == str(s) and r["NR_TURNO"] == "2")
            xs.append(sum(int(r["QT_VOTOS"]) for r in rows if r["NR_SECAO"] == str(s) and r["NR_TURNO"] == "1" and r["NM_VOTAVEL"] == c) / t1)
            ys.append(sum(int(r["QT_VOTOS"]) for r in rows if r["NR_SECAO"] == str(s) and r["NR_TURNO"] == "2" and r["NM_VOTAVEL"] == c) / t2)
        slope, intercept = np.polyfit(xs, ys, 1)
        r2 = np.corrcoef(xs, ys)[0, 1] ** 2
        assert got[c].stations == 12
        assert got[c].slope == pytest.approx(slope, rel=1e-6)
        assert got[c].intercept == pytest.approx(intercept, abs=1e-9)
        assert got[c].r2 == pytest.approx(r2, rel=1e-6)


def test_transfer_matrix_recovers_a_known_split(spark):
    got = {(r.from_choice, r.to_choice): r.transfer_share for r in
           estimates.vote_transfer_matrix(ballots(spark, station_rows(40))).collect()}
    assert got[("A", "A")] == pytest.approx(1.0, abs=0.05)
    assert got[("B", "B")] == pytest.approx(1.0, abs=0.05)
    assert got[("C", "A")] == pytest.approx(0.3, abs=0.05)
    assert got[("C", "B")] == pytest.approx(0.7, abs=0.05)
    for frm in ("A", "B", "C"):
        assert sum(v for (f, _), v in got.items() if f == frm) == pytest.approx(1.0)


def test_transfer_matrix_leaves_out_absent_choices_and_marks_states_that_tell_too_little(spark):
    rows = station_rows(40)
    few = [r | {"SG_UF": "SP"} for r in station_rows(2)]  # two stations, three choices
    few += [{"NR_TURNO": "1", "CD_CARGO_PERGUNTA": "1", "SG_UF": "RR", "NR_SECAO": "1", "NM_VOTAVEL": "D", "QT_VOTOS": "7"},
            {"NR_TURNO": "2", "CD_CARGO_PERGUNTA": "1", "SG_UF": "RR", "NR_SECAO": "1", "NM_VOTAVEL": "A", "QT_VOTOS": "7"}]
    got = estimates.vote_transfer_matrix(ballots(spark, rows + few)).collect()
    assert {(r.SG_UF, r.from_choice) for r in got} == {("AC", c) for c in "ABC"} | {("SP", c) for c in "ABC"} | {("RR", "D")}
    assert all(r.determined == (r.SG_UF != "SP") and (r.transfer_share is None) == (r.SG_UF == "SP") for r in got)
    assert [(r.to_choice, r.transfer_share, r.stations) for r in got if r.SG_UF == "RR"] == [("A", 1.0, 1)]


def test_transfer_matrix_weighs_stations_by_their_voters(spark):
    rows = []
    for s, (size, kept) in enumerate([(9000, 1.0), (1000, 0.0)]):  # one choice, so its share is the voters' mean
        for rnd, votes in (("1", {"A": size}), ("2", {"A": int(size * kept), "B": int(size * (1 - kept))})):
            rows += [{"NR_TURNO": rnd, "CD_CARGO_PERGUNTA": "1", "SG_UF": "AC", "NR_SECAO": str(s), "NM_VOTAVEL": n, "QT_VOTOS": str(v)}
                     for n, v in votes.items()]
    got = {r.to_choice: r.transfer_share for r in estimates.vote_transfer_matrix(ballots(spark, rows)).collect()}
    assert got == {"A": pytest.approx(0.9), "B": pytest.approx(0.1)}


def test_full_sample_equals_the_report(spark):
    rows = ballots(spark, station_rows())
    est = estimates.sampled_runoff_estimate(rows, fraction=1.0).collect()
    rep = I.runoff_report(rows).collect()
    assert normalised((r.SG_UF, r.NM_VOTAVEL, r.votes_1_est, r.votes_2_est, r.share_1_est, r.share_2_est) for r in est) == \
        normalised((r.SG_UF, r.NM_VOTAVEL, r.votes_1, r.votes_2, r.share_1, r.share_2) for r in rep)


def test_regression_has_a_row_for_a_finalist_without_votes_in_a_state(spark):
    rows = station_rows()
    # Invented stations of a second state where only B and C get votes.
    for s in range(3):
        for rnd, votes in (("1", {"B": 10 + s, "C": 5}), ("2", {"B": 15 + s, "C": 3 + 2 * s})):
            for name, v in votes.items():
                rows.append({"NR_TURNO": rnd, "CD_CARGO_PERGUNTA": "1", "SG_UF": "RR", "NR_SECAO": str(s),
                             "NM_VOTAVEL": name, "QT_VOTOS": str(v)})
    got = {(r.SG_UF, r.NM_VOTAVEL): r for r in estimates.round_share_regression(ballots(spark, rows)).collect()}
    # C has round-2 votes in RR, so it is a finalist everywhere; in AC it has none
    # in round 2, so its points have no spread there.
    assert set(got) == {(st, c) for st in ("AC", "RR") for c in ("A", "B", "C")}
    assert got[("AC", "C")].slope is None
    assert got[("RR", "A")].stations == 3
    assert got[("RR", "A")].slope is None and got[("RR", "A")].r2 is None
    assert got[("RR", "B")].slope is not None
