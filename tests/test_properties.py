"""Laws of the round comparison, checked on generated rows."""


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ballotflow.plans import indicators as I
from ballotflow.plans import quality
from ballotflow.testing import normalised
from tests.rows import ballots

STATES = ["AC", "RR", None]
CHOICES = ["JOÃO", "MARIA", "CARLA", "Branco", "Nulo", None]

row = st.fixed_dictionaries(
    {
        "NR_TURNO": st.sampled_from(["1", "2", "01", "3", None]),
        "CD_CARGO_PERGUNTA": st.sampled_from(["1", "1", "3"]),
        "SG_UF": st.sampled_from(STATES),
        "NM_VOTAVEL": st.sampled_from(CHOICES),
        "QT_VOTOS": st.one_of(st.integers(0, 500).map(str), st.sampled_from(["abc", None, " 7"])),
    }
)

SETTINGS = settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(row, min_size=1, max_size=30), st.randoms())
def test_order_split_and_partitioning_change_nothing(spark, rows, rnd):
    base = normalised(I.runoff_report(ballots(spark, rows)).collect())
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    split = []
    for r in shuffled:
        v = r["QT_VOTOS"]
        if v is not None and v.strip().isdigit() and int(v) > 1:
            k = int(v)
            split += [dict(r, QT_VOTOS=str(k // 2)), dict(r, QT_VOTOS=str(k - k // 2))]
        else:
            split.append(r)
    assert normalised(I.runoff_report(ballots(spark, split)).collect()) == base
    spread = ballots(spark, shuffled).repartition(3)
    assert normalised(I.runoff_report(spread).collect()) == base


@SETTINGS
@given(st.lists(row, min_size=1, max_size=30), st.integers(1, 400))
def test_eliminated_candidates_never_change_round1_shares(spark, rows, votes):
    finalists = {r["NM_VOTAVEL"] for r in rows if r["NR_TURNO"] in ("2",) and r["CD_CARGO_PERGUNTA"] == "1"}
    name = "ELIMINADO"
    assert name not in finalists
    extra = rows + [{"NR_TURNO": "1", "CD_CARGO_PERGUNTA": "1", "SG_UF": "AC", "NM_VOTAVEL": name, "QT_VOTOS": str(votes)}]
    a = normalised(I.round1_share(ballots(spark, rows)).collect())
    b = normalised(I.round1_share(ballots(spark, extra)).collect())
    assert a == b


@SETTINGS
@given(st.lists(row, min_size=1, max_size=30))
def test_shares_add_up_to_100(spark, rows):
    check = I.share_total_check(ballots(spark, rows)).collect()
    totals = {(r.NR_TURNO, r.SG_UF): r for r in I.region_totals(ballots(spark, rows)).collect()}
    for r in check:
        t = totals.get((r.NR_TURNO, r.SG_UF))
        if r.null_shares == 0 and t is not None and t.total_votes and t.total_votes > 0:
            assert abs(float(r.deviation)) <= 0.005 * r.rows + 1e-9


def test_latest_bulletin_law(spark):
    # Invented bulletin rows: a station sent twice, plus an exact repeat.
    base = {"NR_TURNO": "1", "CD_CARGO_PERGUNTA": "1", "SG_UF": "AC", "NM_VOTAVEL": "JOÃO", "QT_VOTOS": "5"}
    first = dict(base, source_file="a.csv", DT_BU_RECEBIDO="06/10/2030 18:00:00")
    resent = dict(base, source_file="a_reenvio.csv", DT_BU_RECEBIDO="07/10/2030 09:00:00")
    rows = [first, first, resent, resent, dict(resent, NM_VOTAVEL="MARIA")]
    kept = quality.latest_bulletin_rows(ballots(spark, rows)).collect()
    assert sorted((r.source_file, r.NM_VOTAVEL) for r in kept) == [("a_reenvio.csv", "JOÃO"), ("a_reenvio.csv", "MARIA")]
    dedup = I.runoff_report(quality.latest_bulletin_rows(ballots(spark, rows + [first, resent])))
    assert normalised(dedup.collect()) == normalised(I.runoff_report(ballots(spark, kept)).collect())


