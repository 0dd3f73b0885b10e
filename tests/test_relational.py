"""The step-by-step composition of the final report equals the fused plan."""

from pyspark.sql import functions as F

from ballotflow.functions import count_change, percent_of, point_change
from ballotflow.operators import relational as O
from ballotflow.plans import indicators as I
from ballotflow.schema import CHOICE, PUBLISHED_NAMES, STATE
from ballotflow.testing import normalised
from tests.rows import ballots, edge_rows


def test_composed_report_equals_fused(spark):
    raw = ballots(spark, edge_rows())
    fact = O.cast_counts(O.project_votes(O.filter_office(raw)))
    assert dict(fact.dtypes)["QT_VOTOS"] == "int"
    finalists = O.distinct_choices(O.filter_round(fact, 2))
    t1 = O.keep_finalists(O.tally(O.filter_round(fact, 1), [STATE, CHOICE], "QT_VOTOS", "v1"), finalists)
    t2 = O.tally(O.filter_round(fact, 2), [STATE, CHOICE], "QT_VOTOS", "v2")
    s1 = O.attach_region_total(t1, "v1", alias="t1").withColumn("share_1", percent_of("v1", "t1"))
    s2 = O.attach_region_total(t2, "v2", alias="t2").withColumn("share_2", percent_of("v2", "t2"))
    both = O.align_rounds(s1, s2)
    composed = both.select(
        STATE, CHOICE, F.col("v1").alias("votes_1"), F.col("v2").alias("votes_2"), "share_1", "share_2",
        point_change("share_1", "share_2").alias("share_change"), count_change("v1", "v2").alias("vote_change"),
    )
    assert normalised(composed.collect()) == normalised(I.runoff_report(raw).collect())


def test_report_columns_keep_special_names(spark):
    df = spark.createDataFrame([(1, 2)], "votes_1 int, share_change int")
    renamed = O.report_columns(df, PUBLISHED_NAMES)
    assert renamed.columns == ["VotosUFCandidato-1T", "Dif. % Votos UF"]
    back = O.report_columns(renamed, {v: k for k, v in PUBLISHED_NAMES.items()})
    assert back.columns == ["votes_1", "share_change"]
