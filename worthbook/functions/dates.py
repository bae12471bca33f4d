"""Helpers for grouping and labeling reports by calendar month."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from worthbook.model import ALL


def month_of(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_label(month_col: Column | str) -> Column:
    """Format a month as ``yyyy-MM``, or as ``All`` if it is null (a subtotal row)."""
    return F.coalesce(F.date_format(month_col, "yyyy-MM"), F.lit(ALL))
