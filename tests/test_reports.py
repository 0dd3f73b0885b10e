"""Reports on made-up ballot rows, each against a plain Python version of what it computes."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from ballotflow.operators.dedup import latest_bulletins
from ballotflow.plans import clusters, deputies, lead, names, stations
from tests.rows import ballots

STATION = ("SG_UF", "CD_MUNICIPIO", "NR_ZONA", "NR_SECAO")


def row(section="1", rnd="1", office="1", state="AC", choice="A", votes="10", **more):
    return {"NR_TURNO": rnd, "CD_CARGO_PERGUNTA": office, "SG_UF": state, "NR_SECAO": section, "NM_VOTAVEL": choice, "QT_VOTOS": votes, **more}


@pytest.fixture(scope="module")
def night():
    """Two rounds of a made-up count with re-sent bulletins, repeated rows and unreadable fields."""
    draw, rows = random.Random(5), []
    for section, rnd, state in itertools.product(range(25), "12", ("AC", "SP", None)):
        for sent in range(1 + (draw.random() < 0.2)):
            time = f"{26 + sent}/10/2030 {draw.randrange(17, 20)}:0{draw.randrange(3)}:0{draw.randrange(4)}" if draw.random() < 0.95 else "soon"
            for choice in draw.sample(["A", "B", "É", "a", None], draw.randrange(1, 6)):
                made = row(str(section), rnd, state=state, choice=choice, votes=draw.choice(["x", None, *map(str, range(-1, 60))]), DT_BU_RECEBIDO=time,
                           QT_APTOS=draw.choice(["200", "310", "-"]), source_file=f"b{sent}.csv")
                rows += [made] * draw.choice([1, 1, 1, 2])
    return rows


def latest(spark, rows):
    return [r.asDict() for r in latest_bulletins(ballots(spark, rows)).collect()]


def number(text):
    return int(text) if text and text.lstrip("-").isdigit() else None


def moment(text):
    return (text[6:10], text[3:5], text[:2], text[11:]) if text[:1].isdigit() else None


def test_lead_before_and_after_each_bulletin(spark, night):
    bulletins = defaultdict(list)
    for r in latest(spark, night):
        if r["SG_UF"]:
            bulletins[(r["NR_TURNO"], *(r[c] for c in STATION))].append(r)
    received = {k: max((moment(r["DT_BU_RECEBIDO"]) for r in rows if moment(r["DT_BU_RECEBIDO"])), default=None) for k, rows in bulletins.items()}

    def count(rnd, able):
        votes = Counter()
        for k, rows in bulletins.items():
            if k[0] == rnd and received[k] and able(received[k]):
                for r in rows:
                    if r["NM_VOTAVEL"] is not None:
                        votes[r["NM_VOTAVEL"]] += number(r["QT_VOTOS"]) or 0
        best = sorted((-v, c) for c, v in votes.items())
        return (best[0][1], -best[0][0] + (best[1][0] if len(best) > 1 else 0)) if best else (None, 0)

    expected = {(int(k[0]), *k[1:]): (*count(k[0], lambda t: t < received[k]), *count(k[0], lambda t: t <= received[k])) for k in bulletins if received[k]}
    got = {tuple(r)[:5]: tuple(r)[6:] for r in lead.lead_at_receipt(ballots(spark, night)).collect()}
    assert got == expected and len(got) > 60


def test_margins_follow_the_formula(spark, night):
    until, rnd = "2030-10-26 18:01:30", 1
    result = {r.NM_VOTAVEL: r for r in stations.projected_result(ballots(spark, night), until, rnd).collect()}
    limit = ("2030", "10", "26", "18:01:30")
    own = [r for r in night if r["SG_UF"] and r["NR_TURNO"] == "1"]
    voters = defaultdict(int)
    for r in own:
        key = (r["SG_UF"], r["NR_SECAO"])
        voters[key] = max(voters[key], number(r["QT_APTOS"]) or 0)
    counted = defaultdict(Counter)
    for r in latest(spark, [r for r in own if moment(r["DT_BU_RECEBIDO"]) and moment(r["DT_BU_RECEBIDO"]) <= limit]):
        counted[r["SG_UF"], r["NR_SECAO"]][r["NM_VOTAVEL"]] += number(r["QT_VOTOS"]) or 0
    expected = {}
    for choice, r in result.items():
        total = 0
        for state in ("AC", "SP"):
            here = [k for k in counted if k[0] == state]
            n, everyone = len(here), [k for k in voters if k[0] == state]
            if not n or not sum(voters[k] for k in here):
                continue
            factor = sum(voters[k] for k in everyone) / sum(voters[k] for k in here)
            e = {k: factor * (counted[k][choice] - r.projected_share / 100 * sum(v for c, v in counted[k].items() if c is not None)) for k in here}
            slope = sum(e.values()) / sum(voters[k] for k in here)
            if n > 1:
                total += (1 - n / len(everyone)) * n / (n - 1) * sum((e[k] - voters[k] * slope) ** 2 for k in here)
        expected[choice] = 196 * math.sqrt(total) / sum(x.projected_votes for x in result.values())
    got = {r.NM_VOTAVEL: r for r in stations.projection_margins(ballots(spark, night), until, rnd).collect()}
    assert {c: r.projected_share for c, r in got.items()} == pytest.approx({c: r.projected_share for c, r in result.items()})
    assert {c: r.margin for c, r in got.items()} == pytest.approx(expected) and min(expected.values()) > 0


def test_margins_are_zero_once_every_station_is_counted(spark):
    rows = [row(str(i), choice=c, votes=str(i * 7 % 5)) for i in range(6) for c in "AB"]
    assert {r.margin for r in stations.projection_margins(ballots(spark, rows), "2031-01-01 00:00:00", 1).collect()} == {0.0}


def test_missing_bulletins_name_the_station_that_took_them_in(spark):
    rows = [row("1"), row("1", "2"), row("12", QT_APTOS="x"), row("12", "01", QT_APTOS="250"), row("13", "2"), row("14"), row(None), row("15", office="3"),
            row("9", DS_AGREGADAS="14"), row("9", "2", DS_AGREGADAS="0012, 99,x"), row("8", "2", DS_AGREGADAS="12"), row("8"),
            row("10", "2", DS_AGREGADAS="14", NR_ZONA="2"), row("10", NR_ZONA="2")]
    got = {tuple(r)[3:] for r in stations.missing_bulletins(ballots(spark, rows + rows)).collect()}
    assert got == {("12", 2, 250, "8"), ("13", 1, 300, None), ("14", 2, 300, None)}


def test_seats_are_given_one_by_one(spark):
    draw, rows = random.Random(8), []
    for state, party, who in itertools.product(("AC", "SP"), range(1, 6), range(5)):
        kind = "4" if who == 4 else "1"
        rows.append(row(office="6", state=state, choice=f"N{who}", votes=str(draw.choice([0, 10, 10, 20, 35, 60]) - 90 * (party == 5 and kind == "4")),
                        NR_PARTIDO=str(party), NR_VOTAVEL=f"{party}{who}", CD_TIPO_VOTAVEL=kind))
    rows += [row(office="6", NR_PARTIDO="-1", NR_VOTAVEL="95", votes="900"), row(office="6", NR_PARTIDO="1", NR_VOTAVEL=None, votes="5"), row(office="6", rnd="2")]
    expected = set()
    for state, seats in (("AC", 8), ("SP", 11)):
        own = [r for r in rows if r["SG_UF"] == state and r["NR_TURNO"] == "1" and int(r["NR_PARTIDO"]) > 0]
        totals, won = Counter(), Counter()
        for r in own:
            totals[int(r["NR_PARTIDO"])] += int(r["QT_VOTOS"])
        left = {p: sorted((-int(r["QT_VOTOS"]), r["NR_VOTAVEL"]) for r in own if r["NR_PARTIDO"] == str(p) and r.get("CD_TIPO_VOTAVEL", "1") == "1"
                          and r["NR_VOTAVEL"] and int(r["QT_VOTOS"]) > 0) for p in totals}
        for seat in range(1, seats + 1):
            able = [p for p in totals if left[p]]
            if able:
                party = min(able, key=lambda p: (-totals[p] / (won[p] + 1), -totals[p], p))
                votes, candidate = left[party].pop(0)
                won[party] += 1
                expected.add((state, party, candidate, -votes, totals[party], seat))
    got = deputies.elected_deputies(ballots(spark, rows), seats_by_state={"SP": 11}).collect()
    assert {(r.SG_UF, r.NR_PARTIDO, r.NR_VOTAVEL, r.votes, r.party_votes, r.seat) for r in got} == expected and len(got) == len(expected)


def edits(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(last[j] + 1, now[-1] + 1, last[j - 1] + (x != y)))
        last = now
    return last[-1]


def test_names_match_the_nearest_municipality(spark):
    draw = random.Random(3)
    own = [("".join(draw.choice("ABC'ã ") for _ in range(draw.randrange(1, 12))), str(i % 40)) for i in range(60)] + [("São João d'Oeste", "77"), (None, "1"), ("--", "2")]
    rows = [row(state=s, NM_MUNICIPIO=name, CD_MUNICIPIO=code) for name, code in own for s in ("AC", "SP")]
    asked = [("AC", n) for n in {"sao joao doeste", "SAO  JOÃO D OESTEXX", "nowhere near", "?", "A", "", *("".join(draw.choice("abcA ") for _ in range(draw.randrange(1, 12))) for _ in range(50))}]
    outside = spark.createDataFrame([*asked, ("SP", None), (None, "A"), ("RR", "ABC")], "SG_UF string, name string")
    for limit in (1, 2):
        expected = {("RR", "ABC", None, None, 0)}
        for state, name in asked:
            if not names.plain(name):
                continue
            near = [(edits(names.plain(name), names.plain(n)), code) for n, code in own if n and names.plain(n)]
            least = min(d for d, _ in near)
            codes = {code for d, code in near if d == least} if least <= limit else set()
            expected.add((state, name, min(codes) if len(codes) == 1 else None, least if codes else None, len(codes)))
        assert {tuple(r) for r in names.match_municipality_names(outside, ballots(spark, rows), limit).collect()} == expected


def test_clusters_are_near_the_best_grouping(spark):
    draw = np.random.default_rng(6)
    centres = np.array([[70, 20, 10], [20, 70, 10], [10, 10, 80], [40, 40, 20]])
    points = np.maximum(centres[draw.integers(0, 4, 60)] + draw.integers(-6, 7, (60, 3)), 0)
    rows = [row(choice=c, votes=str(v), CD_MUNICIPIO=f"{i:03}") for i, p in enumerate(points) for c, v in zip("ABC", p, strict=True)]
    rows += [row(votes="0", CD_MUNICIPIO="none"), row(votes="5", CD_MUNICIPIO=None), row(rnd="2", choice="Z", CD_MUNICIPIO="000")]
    got = sorted(map(tuple, clusters.municipality_clusters(ballots(spark, rows), 4).collect()))
    x = points / points.sum(axis=1, keepdims=True)
    label = np.array([r[2] for r in got])
    assert len(got) == 60 and set(label) == {1, 2, 3, 4}
    means = np.array([x[label == c].mean(axis=0) for c in (1, 2, 3, 4)])
    apart = np.sqrt(((x[:, None] - means) ** 2).sum(axis=2))
    np.testing.assert_allclose([r[3] for r in got], apart[range(60), label - 1], atol=1e-9)
    assert (apart[range(60), label - 1] <= apart.min(axis=1) + 1e-9).all()
    best = np.inf
    for _ in range(200):
        c = x[draw.choice(60, 4, replace=False)]
        for _ in range(30):
            own = ((x[:, None] - c) ** 2).sum(axis=2).argmin(axis=1)
            c = np.array([x[own == k].mean(axis=0) if (own == k).any() else c[k] for k in range(4)])
        best = min(best, ((x[:, None] - c) ** 2).sum(axis=2).min(axis=1).sum())
    assert sum(r[3] ** 2 for r in got) <= 1.25 * best


def test_few_profiles_and_none(spark):
    rows = [row(choice=c, CD_MUNICIPIO=str(i)) for i, c in enumerate("AABBBC")]
    got = {r.CD_MUNICIPIO: r for r in clusters.municipality_clusters(ballots(spark, rows), 5).collect()}
    assert len({r.cluster for r in got.values()}) == 3 and all(r.distance == 0 for r in got.values())
    assert got["0"].cluster == got["1"].cluster != got["2"].cluster
    assert clusters.municipality_clusters(ballots(spark, [])).count() == 0
