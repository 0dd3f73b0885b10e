"""Column expressions shared by every report."""

from ballotflow.functions.readings import (
    checked_int,
    count_change,
    percent_of,
    point_change,
    read_int,
    read_time,
)

__all__ = [
    "checked_int", "count_change", "percent_of", "point_change", "read_int", "read_time",
]
