"""Typed views of vote rows.

Raw ballot rows carry every field as text. The views here read the round,
the office and the counts as integers once, keep the grouping columns as
exact text, and project only what the reports need so the Parquet scan
reads few columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotflow.functions import read_int
from ballotflow.schema import CHOICE, OFFICE, PRESIDENT, ROUND, STATE, VOTES


def office_rows(ballot_rows: DataFrame, office: int | None = PRESIDENT) -> DataFrame:
    """Rows of one office: ``CD_CARGO_PERGUNTA`` reads as ``office``.

    ``office=None`` keeps every row, whatever its office text (null included).
    """
    if office is None:
        return ballot_rows
    return ballot_rows.where(read_int(OFFICE) == F.lit(office))


def vote_rows(
    ballot_rows: DataFrame,
    region: Sequence[str] = (STATE,),
    office: int | None = PRESIDENT,
    choice: str = CHOICE,
) -> DataFrame:
    """``(round, *region, choice, votes)`` for raw rows of one office.

    ``round`` and ``votes`` are the integer readings of ``NR_TURNO`` and
    ``QT_VOTOS``; region and choice columns are copied as exact text.
    """
    return office_rows(ballot_rows, office).select(
        read_int(ROUND).alias("round"),
        *[F.col(c) for c in region],
        F.col(choice),
        read_int(VOTES).alias("votes"),
    )


def fact_vote_rows(
    fact: DataFrame, region: Sequence[str] = (STATE,), choice: str = CHOICE
) -> DataFrame:
    """The same view over the typed fact table, whose counts are already int."""
    return fact.select(
        read_int(ROUND).alias("round"),
        *[F.col(c) for c in region],
        F.col(choice),
        F.col(VOTES).cast("int").alias("votes"),
    )
