"""Broadcast hints for sides that are small by construction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast hint for a side whose row count is bounded by construction.

    Used for snapshot calendars (at most one row per manifest file) and for
    tables of fixed size.
    """
    return F.broadcast(df)
