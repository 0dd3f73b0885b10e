"""Fact table, write modes, publishing and loading."""

import os

import pytest

from ballotflow.schema import FACT_COLUMNS, PUBLISHED_TABLES
from ballotflow.sources import store
from ballotflow.testing import normalised
from tests.rows import ballots, edge_rows


def test_ingest_votes_types_and_rows(spark):
    rows = ballots(spark, edge_rows() + [{"NR_TURNO": "01", "CD_CARGO_PERGUNTA": "01", "SG_UF": "AC",
                                          "NM_VOTAVEL": "JOÃO", "QT_VOTOS": " 12"}])
    fact = store.ingest_votes(rows)
    assert fact.columns == FACT_COLUMNS
    types = dict(fact.dtypes)
    assert [types[c] for c in ("QT_APTOS", "QT_COMPARECIMENTO", "QT_ABSTENCOES", "QT_VOTOS", "QT_ELEITORES_BIOMETRIA_NH")] == ["int"] * 5
    assert fact.count() == 29
    extra = fact.where("QT_VOTOS = 12").first()
    assert extra.NR_TURNO == "1"


def test_write_modes(spark, scratch):
    folder = os.path.join(scratch, "t")
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    store.write_parquet(a, folder, "errorifexists")
    with pytest.raises(Exception):
        store.write_parquet(b, folder, "errorifexists")
    store.write_parquet(b, folder, "ignore")
    assert [r.x for r in spark.read.parquet(folder).collect()] == [1]
    store.write_parquet(b, folder, "overwrite")
    assert sorted(r.x for r in spark.read.parquet(folder).collect()) == [2, 3]
    with pytest.raises(ValueError):
        store.write_parquet(b, folder, "append-please")


def test_publish_twice_and_load(spark, scratch):
    root = os.path.join(scratch, "results")
    first = ballots(spark, edge_rows())
    counts = {r.table: r.rows for r in store.publish_results(spark, first, root, "overwrite").collect()}
    assert list(counts) == PUBLISHED_TABLES
    assert counts["fact"] == 28 and counts["tabela_final"] == 10 and counts["candidatos_2t"] == 5
    final = spark.read.parquet(f"{root}/tabela_final")
    assert final.columns == ["SG_UF", "NM_VOTAVEL", "VotosUFCandidato-1T", "VotosUFCandidato-2T",
                             "% Votos UF 1T", "% Votos UF 2T", "Dif. % Votos UF", "Dif. VotosUFCandidato"]
    # A second run on changed input: overwrite replaces every dataset, the final table included.
    changed = ballots(spark, [r for r in edge_rows() if r["SG_UF"] != "AC"])
    again = {r.table: r.rows for r in store.publish_results(spark, changed, root, "overwrite").collect()}
    assert again["tabela_final"] == 6 and again["fact"] == 18
    kept = {r.table: r.rows for r in store.publish_results(spark, first, root, "ignore").collect()}
    assert kept == again
    described = {r.table: (r.rows, list(r.columns)) for r in store.describe_results(spark, root).collect()}
    assert "candidatos_2t" not in described and described["fact"][0] == 18
    assert described["tabela_final"][1] == final.columns
    with pytest.raises(Exception):
        store.describe_results(spark, os.path.join(scratch, "missing"))


def test_fact_partitioned_by_round_prunes_and_keeps_text(spark, scratch):
    folder = os.path.join(scratch, "fact_by_round")
    rows = ballots(spark, edge_rows())
    store.write_fact(rows, folder, "overwrite", partition_by=("NR_TURNO",))
    assert sorted(n for n in os.listdir(folder) if n.startswith("NR_TURNO=")) == ["NR_TURNO=1", "NR_TURNO=2"]
    fact = store.read_fact(spark, folder)
    assert fact.columns == FACT_COLUMNS and dict(fact.dtypes)["NR_TURNO"] == "string"
    assert normalised(fact.collect()) == normalised(store.ingest_votes(rows).collect())
    second = fact.where("NR_TURNO = '2'")
    plan = second._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(NR_TURNO" in plan and "= 2)" in plan
    assert second.count() == store.ingest_votes(rows).where("NR_TURNO = '2'").count() == 13
