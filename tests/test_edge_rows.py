"""The round-comparison rules on thirty hand-built rows."""

from decimal import Decimal as D

import pytest

from ballotflow.plans import indicators as I
from tests.rows import ballots, edge_rows

EXPECTED_REPORT = {
    ("AC", "Branco"): (10, 4, D("10.00"), D("2.00"), D("-8.00"), -6),
    ("AC", "JOÃO"): (50, 90, D("50.00"), D("45.00"), D("-5.00"), 40),
    ("AC", "MARIA"): (30, 100, D("30.00"), D("50.00"), D("20.00"), 70),
    ("AC", "Nulo"): (10, 6, D("10.00"), D("3.00"), D("-7.00"), -4),
    ("AP", "JOÃO"): (0, 5, None, D("50.00"), None, 5),
    ("AP", "MARIA"): (0, None, None, None, None, None),
    ("RR", "JOÃO"): (1, 2, D("33.33"), D("66.67"), D("33.34"), 1),
    ("RR", "MARIA"): (1, 1, D("33.33"), D("33.33"), D("0.00"), 0),
    ("TO", "JOÃO"): (23, 1, D("14.37"), D("25.00"), D("10.63"), -22),
    ("TO", "MARIA"): (137, 1, D("85.63"), D("25.00"), D("-60.63"), -136),
}


@pytest.fixture(scope="module")
def edge(spark):
    return ballots(spark, edge_rows())


def test_runoff_report(edge):
    rows = I.runoff_report(edge).collect()
    got = {(r[0], r[1]): tuple(r[2:]) for r in rows}
    assert got == EXPECTED_REPORT


@pytest.mark.parametrize(
    "report, count",
    [
        (I.runoff_choices, 5),
        (I.round1_votes, 12),
        (I.round2_votes, 13),
        (I.round1_share, 11),
        (I.round2_share, 12),
        (I.vote_swing, 10),
        (I.share_swing, 10),
        (I.runoff_report, 10),
    ],
)
def test_row_counts(edge, report, count):
    assert report(edge).count() == count


def test_null_choice_and_state_rules(edge):
    choices = {r[0] for r in I.runoff_choices(edge).collect()}
    assert None in choices and "CARLA" not in choices
    r1 = {(r[0], r[1]) for r in I.round1_votes(edge).collect()}
    assert (None, "JOÃO") in r1 and ("AP", None) not in r1
    r2 = {(r[0], r[1]) for r in I.round2_votes(edge).collect()}
    assert ("AP", None) in r2 and (None, "JOÃO") in r2
    s1 = {(r[0], r[1]) for r in I.round1_share(edge).collect()}
    assert all(state is not None for state, _ in s1)


def test_round1_denominator_excludes_eliminated(edge):
    shares = {(r[0], r[1]): r[2] for r in I.round1_share(edge).collect()}
    assert shares[("AC", "JOÃO")] == D("50.00")
    totals = {(r[0], r[1]): r[2] for r in I.region_totals(edge).collect()}
    assert totals[(1, "AC")] == 100 and totals[(2, "AC")] == 200
    assert totals[(1, None)] == 9


def test_office_filter_and_all_offices(edge):
    mixed = {(r[0], r[1]) for r in I.runoff_report_all_offices(edge).collect()}
    assert ("AC", "CARLA") in mixed
    gov = {(r[0], r[1]) for r in I.governor_runoff_report(edge).collect()}
    assert gov == set()


def test_one_round_choices(edge):
    got = {(r[0], r[1]): (r[2], r[3]) for r in I.one_round_choices(edge).collect()}
    assert got[("RR", "Branco")] == (1, 1)
    assert got[("TO", "Nulo")] == (2, 2)


def test_top_swings_and_preview(edge):
    top = I.top_swings(edge, n=3).collect()
    assert [(r["SG_UF"], r["NM_VOTAVEL"], r["rank"]) for r in top] == [
        ("RR", "JOÃO", 1), ("AC", "MARIA", 2), ("TO", "JOÃO", 3)
    ]
    prev = I.preview_rows(edge, n=4).collect()
    assert [(r[0], r[1]) for r in prev] == sorted(EXPECTED_REPORT)[:4]


def test_report_by_office_equals_the_single_office_reports(spark, data_dir):
    from ballotflow import jobs
    from ballotflow.testing import normalised

    folder = f"{data_dir}/odd"
    by_office = jobs.runoff_report_by_office(spark, folder)
    for office, report in ((1, jobs.runoff_report), (3, jobs.governor_runoff_report)):
        part = by_office.where(f"CD_CARGO_PERGUNTA = {office}").drop("CD_CARGO_PERGUNTA")
        assert normalised(part.collect()) == normalised(report(spark, folder).collect())
