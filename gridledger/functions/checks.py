"""Guards that fail a query on bad input, and safe division."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def guard(df: DataFrame, bad: Column, message: str) -> DataFrame:
    """Fail the query when any row meets ``bad``.

    The check is a filter, so Catalyst can neither prune nor skip it.
    """
    return df.where(F.when(F.coalesce(bad, F.lit(False)), F.raise_error(F.lit(message))).otherwise(F.lit(True)))


def ratio(num, den) -> Column:
    """num / den as double; NULL when either is NULL or den is 0."""
    n = (F.col(num) if isinstance(num, str) else num).cast("double")
    d = (F.col(den) if isinstance(den, str) else den).cast("double")
    return F.when(d != 0, n / d)
