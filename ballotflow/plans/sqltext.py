"""Fragments for the DuckDB statements that state what reports return.

The statements run over views named like the input tables (``ballot_rows``,
``landing_objects``, ``office_codes``) and are written with plain joins, so
they are independent of the fused Spark plans they check.
"""

from __future__ import annotations


def int_of(column: str) -> str:
    """Integer reading of a text column, as in ``functions.read_int``."""
    t = f"trim({column}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def time_of(column: str) -> str:
    """Timestamp reading of ``dd/mm/yyyy HH:MM:SS`` text, as in ``functions.read_time``."""
    return (
        f"(CASE WHEN regexp_full_match({column}, "
        f"'[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({column}, '%d/%m/%Y %H:%M:%S') END)"
    )


def pct(part: str, total: str, digits: int = 5) -> str:
    """``part / total * 100`` in double precision, cast to decimal(digits,2)."""
    return (
        f"TRY_CAST(CAST({part} AS DOUBLE) / CAST(nullif({total}, 0) AS DOUBLE) * 100 "
        f"AS DECIMAL({digits},2))"
    )


def cols(names) -> str:
    """Comma-separated column list."""
    return ", ".join(names)


def null_safe_join(left: str, right: str, names) -> str:
    """Join condition treating two nulls as equal on every named column."""
    return " AND ".join(f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in names)
