"""Physical plans of the flagship report: one scan, no join, no Python."""

from contextlib import nullcontext

from pyspark.sql import DataFrameWriter

from ballotflow import jobs
from ballotflow.operators.dedup import latest_bulletins, latest_bulletins_in_place
from ballotflow.plans import estimates, names, quality, timing
from ballotflow.tables import WIDE_ROWS, read_table
from tests.rows import ballots, edge_rows


def _plan(df) -> str:
    """The executed physical plan; with adaptive execution, its final part only."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_flagship_plan(spark, data_dir):
    df = jobs.runoff_report(spark, f"{data_dir}/sf0.001")
    df.collect()
    plan = _plan(df)
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    for used in ("NR_TURNO", "SG_UF", "CD_CARGO_PERGUNTA", "NM_VOTAVEL", "QT_VOTOS"):
        assert used in scan
    assert "QT_APTOS" not in scan and "DS_AGREGADAS" not in scan


def test_station_report_attaches_finalists_with_a_join(spark, data_dir):
    df = jobs.runoff_report_by_station(spark, f"{data_dir}/sf0.001")
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan and plan.count("FileScan parquet") == 1


def test_station_rows_are_not_shuffled_by_choice(spark, data_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.runoff_report_by_station(spark, f"{data_dir}/sf0.001")
        df.collect()
        assert "hashpartitioning(NM_VOTAVEL" not in _plan(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_latest_bulletins_shuffle_full_rows_once(spark, data_dir):
    df = latest_bulletins(read_table(spark, f"{data_dir}/sf0.001", "ballot_rows"))
    df.collect()
    plan = _plan(df)
    assert plan.count("FileScan parquet") == 1 and plan.count("Exchange hashpartitioning") == 1


def test_bulletins_that_nothing_replaces_are_not_shuffled(spark, scratch):
    one = [{"NR_TURNO": "1", "CD_CARGO_PERGUNTA": "1", "SG_UF": "AC", "NM_VOTAVEL": x, "QT_VOTOS": "5"} for x in ("A", "B")]
    repeat = [{**x, "NR_SECAO": "8"} for x in (one[0], one[0], one[1])]
    first = [{**x, "NR_SECAO": "9", "NR_TURNO": "01"} for x in one]
    resent = [{**one[0], "NR_SECAO": "9", "source_file": "bweb_1t_AC_2.csv", "DT_BU_RECEBIDO": "07/10/2030 08:00:00"}]
    odd = [{**one[0], "NR_TURNO": x, "source_file": f} for x, f in (("x", "a.csv"), (None, "b.csv"))]
    alike = [{**one[0], "NR_SECAO": "10", "NR_URNA_EFETIVADA": x} for x in "12"]
    ballots(spark, one + repeat + first + resent + odd + alike).write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    df = latest_bulletins_in_place(rows)
    assert sorted(df.collect(), key=str) == sorted(latest_bulletins(rows).collect(), key=str)
    assert df.count() == 2 + 2 + 1 + 1 + 2
    whole = _plan(df).partition("LeftAnti")
    assert whole[1] and "Exchange hashpartitioning" not in whole[2].partition("FileScan")[0]


def test_good_rows_get_no_list_of_reasons(spark, data_dir, scratch, monkeypatch):
    plans = []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(quality, "settings", lambda spark, values: nullcontext(plans.append(dict(values))))
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (plans.append(_plan(self._df)), write(self, path))[1])
    read = [read_table(spark, f"{data_dir}/sf0.001", x) for x in ("ballot_rows", "office_codes")]
    bad, good = quality.split_bad_rows(*read, str(scratch))
    assert plans[0] == WIDE_ROWS and "array(" not in plans[2]
    assert not any("array(" in x for x in plans[1].splitlines() if "Filter" in x)
    assert spark.read.parquet(bad).count() + spark.read.parquet(good).count() == read[0].count()


def test_timeline_reads_the_rows_once(spark, data_dir):
    """Only the hourly sums, made in one scan, are read again."""
    df = timing.count_timeline(read_table(spark, f"{data_dir}/sf0.001", "ballot_rows"))
    assert df.count() and "FileScan" not in _plan(df)


def test_sampled_votes_are_not_shuffled_by_state(spark, data_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(estimates.sampled_runoff_estimate(read_table(spark, f"{data_dir}/sf0.001", "ballot_rows")))
        scanned = plan[:plan.index("FileScan")]
        assert scanned.rindex("BroadcastHashJoin") > scanned.rfind("Exchange hashpartitioning")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_transfer_sums_hold_one_row_per_station(spark, data_dir):
    plan = _plan(estimates.vote_transfer_matrix(read_table(spark, f"{data_dir}/sf0.001", "ballot_rows")))
    assert "HashAggregate(keys=[SG_UF" in plan and "HashAggregate(keys=[round" not in plan


def test_latest_bulletins_keep_only_the_columns_asked_for(spark, data_dir):
    rows = read_table(spark, f"{data_dir}/sf0.001", "ballot_rows")
    df = latest_bulletins(rows, columns=["SG_UF", "QT_VOTOS"])
    distinct = [x for x in _plan(df).splitlines() if "HashAggregate(keys=" in x]
    assert distinct and not any("NR_URNA_EFETIVADA" in x for x in distinct)
    assert sorted(df.collect(), key=str) == sorted(latest_bulletins(rows).select("SG_UF", "QT_VOTOS").collect(), key=str)


def test_names_are_made_plain_per_municipality_not_per_row(spark, scratch):
    ballots(spark, edge_rows()).write.parquet(f"{scratch}/rows")
    outside = spark.createDataFrame([("SP", "SAO PAULO")], "SG_UF string, name string")
    plan = _plan(names.match_municipality_names(outside, spark.read.parquet(f"{scratch}/rows")))
    assert "ArrowEvalPython" in plan and "FileScan" not in plan
