"""Turnout sketches against exact counts; the stations are invented."""

import pytest

from ballotflow.plans import sketches
from tests.rows import ballots


def station(state, zone, number, hour, eligible, present, round="1"):
    return {"NR_TURNO": round, "CD_CARGO_PERGUNTA": "1", "SG_UF": state, "CD_MUNICIPIO": "1", "NR_ZONA": zone, "NR_SECAO": str(number),
            "QT_APTOS": eligible, "QT_COMPARECIMENTO": present, "DT_BU_RECEBIDO": f"06/10/2030 {hour}:10:00" if hour else None}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    rows = [station("AC", str(s % 3), s, 17 + s % 4, "1000", str(500 + s)) for s in range(300)]
    rows += [station("AC", str(s % 3), s, 23, "1000", str(500 + s)) for s in range(30)]  # re-sent
    rows += [station("SP", "1", 1, None, "0", "5"), station("SP", "1", 2, 18, None, None), station("SP", None, 3, 18, "10", "5")]
    rows += [station("RJ", "1", 1, 18, "200", "150", round="2"), station("RJ", "1", 1, 18, "200", "150", round="x")]
    path = str(tmp_path_factory.mktemp("sketches") / "stored")
    sketches.station_sketches(ballots(spark, rows)).write.parquet(path)
    return spark.read.parquet(path)


def test_states_merge_from_stored_sketches(stored):
    got = {(r.NR_TURNO, r.SG_UF): r for r in sketches.turnout_from_sketches(stored).collect()}
    assert set(got) == {(1, "AC"), (1, "SP"), (2, "RJ")}
    acre = got[1, "AC"]
    assert acre.approx_stations == pytest.approx(300, rel=0.05)
    assert acre.p50 == pytest.approx(63.5, abs=1.5) and acre.p90 == pytest.approx(76.7, abs=1.5)
    assert (got[1, "SP"].approx_stations, got[1, "SP"].p50, got[1, "SP"].p90) == (2, None, None)
    assert (got[2, "RJ"].approx_stations, got[2, "RJ"].p50) == (1, 75.0)


def test_any_region_and_span_of_hours(stored):
    early = stored.where("hour < timestamp_ntz'2030-10-06 19:00:00' and SG_UF = 'AC'")
    country, = sketches.turnout_from_sketches(early, []).collect()
    assert country.approx_stations == pytest.approx(150, rel=0.05)
    zones = sketches.turnout_from_sketches(stored.where("SG_UF = 'AC'"), ["CD_MUNICIPIO", "NR_ZONA"]).collect()
    assert len(zones) == 3 and all(z.approx_stations == pytest.approx(100, rel=0.05) for z in zones)


def test_no_rows_give_no_sketches(stored):
    assert sketches.turnout_from_sketches(stored.where("false")).count() == 0
