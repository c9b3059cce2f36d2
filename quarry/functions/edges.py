"""Column expressions for comma-separated edge lines.

A line is split on ``,`` and empty fields are dropped; nothing is trimmed or
unquoted, so spaces, quotes and a trailing carriage return are part of the
vertex text.  A line is a valid edge when exactly two fields remain.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def edge_fields(line) -> Column:
    """Non-empty comma fields of a line, in order (NULL line gives NULL)."""
    return F.array_remove(F.split(_col(line), ",", -1), "")


def is_edge(fields) -> Column:
    """True for exactly two fields; NULL lines count as bad."""
    return F.coalesce(F.size(_col(fields)) == 2, F.lit(False))


def field_count(fields) -> Column:
    """Number of non-empty fields, 0 for a NULL line."""
    return F.coalesce(F.size(_col(fields)), F.lit(0)).cast("int")
