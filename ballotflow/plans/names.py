"""Municipality names of other sources, matched to the election's codes."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotflow.schema import MUNICIPALITY, STATE
from ballotflow.tables import reliable_checkpoint

NAME = "NM_MUNICIPIO"
LIMIT = 2


def plain(name: str) -> str:
    """``name`` in capital letters without accents, with one space for every run of other characters."""
    bare = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return re.sub("[^A-Z0-9]+", " ", bare.upper()).strip(" ")


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    return names.map(plain, na_action="ignore")


def _pieces(length: int, limit: int) -> list[tuple[int, int]]:
    """Start and end of ``limit + 1`` near equal pieces of a name."""
    edges = [length * i // (limit + 1) for i in range(limit + 2)]
    return list(zip(edges, edges[1:], strict=False))


def own_pieces(name: str, limit: int) -> list[str]:
    """The pieces of a name, each with the name's length and its number."""
    return [f"{len(name)} {i} {name[a:b]}" for i, (a, b) in enumerate(_pieces(len(name), limit))]


def possible_pieces(name: str, limit: int) -> list[str]:
    """All pieces that names which differ from this one in at most ``limit`` characters can share with it."""
    found = {f"{length} {i} {name[a + moved:b + moved]}"
             for length in range(max(0, len(name) - limit), len(name) + limit + 1) for i, (a, b) in enumerate(_pieces(length, limit))
             for moved in range(-limit, limit + 1) if a + moved >= 0}
    return sorted(found)


def _keys(pieces, limit: int):
    return F.pandas_udf(lambda names: names.map(lambda x: pieces(x, limit)), T.ArrayType(T.StringType()))


def municipalities(ballot_rows: DataFrame) -> DataFrame:
    """The distinct ``SG_UF, CD_MUNICIPIO, NM_MUNICIPIO`` without nulls, materialised.

    Otherwise a filter on plain names would move below the grouping, and every
    ballot row's name would be made plain in Python.
    """
    return reliable_checkpoint(ballot_rows.select(STATE, MUNICIPALITY, NAME).distinct().na.drop())


def match_municipality_names(outside: DataFrame, ballot_rows: DataFrame, limit: int = LIMIT) -> DataFrame:
    """``SG_UF, name, CD_MUNICIPIO, distance, codes`` for every distinct ``SG_UF, name`` of ``outside``.

    Names compare by their plain form within their state, by the number of
    characters to insert, delete or replace. ``codes`` counts the
    municipalities at the smallest distance, if that is within ``limit``, and
    the code is given if there is one only. Names without letters or digits,
    and null ones, are left out.

    Of a name cut into one piece more than characters may differ, one piece is
    found unchanged in every similar name, moved by no more than that number.
    So only names that share a piece are compared.
    """
    own = municipalities(ballot_rows).select(STATE, MUNICIPALITY, plain_name(NAME).alias("own")).where("own != ''").distinct()
    names = outside.select(STATE, "name").distinct().na.drop().withColumn("plain", plain_name("name")).where("plain != ''")

    index = own.select("*", F.explode(_keys(own_pieces, limit)("own")).alias("piece"))
    asked = names.select("*", F.explode(_keys(possible_pieces, limit)("plain")).alias("piece"))
    pairs = asked.join(index, [STATE, "piece"]).select(STATE, "name", "plain", MUNICIPALITY, "own").distinct()
    near = pairs.withColumn("distance", F.levenshtein("plain", "own")).where(F.col("distance") <= limit)
    by_distance = near.groupBy(STATE, "name", "distance").agg(F.count_distinct(MUNICIPALITY).alias("codes"), F.min(MUNICIPALITY).alias("code"))
    best = by_distance.groupBy(STATE, "name").agg(F.min(F.struct("distance", "codes", "code")).alias("best"))
    return names.join(best, [STATE, "name"], "left").select(
        STATE, "name", F.when(F.col("best.codes") == 1, F.col("best.code")).alias(MUNICIPALITY), "best.distance", F.coalesce("best.codes", F.lit(0).cast("long")).alias("codes"))
