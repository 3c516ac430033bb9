"""Cleared settlement reports: feed selection, date parsing and each file's own trade date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions import parse_feed_date

# Report files of each feed are recognised by these name prefixes (exact, case-sensitive).
FEED_PREFIXES = {"power": "icecleared_power", "gas": "icecleared_gas"}
# Re-issued reports carry this marker in their name.
CORRECTED_MARKER = "_corrected"


def feed_of(source_file="source_file", prefixes: dict[str, str] = FEED_PREFIXES):
    name = F.col(source_file) if isinstance(source_file, str) else source_file
    expr = None
    for feed, prefix in prefixes.items():
        cond = name.startswith(prefix)
        expr = F.when(cond, F.lit(feed)) if expr is None else expr.when(cond, F.lit(feed))
    return expr


def feed_files(ledger: DataFrame, prefixes: dict[str, str] = FEED_PREFIXES) -> DataFrame:
    """Rows of the report files of known feeds, with a ``feed`` column."""
    return ledger.withColumn("feed", feed_of("source_file", prefixes)).where(F.col("feed").isNotNull())


def own_trade_date():
    """Over a file's rows: its one distinct parsed trade date, else NULL."""
    td = parse_feed_date("trade_date")
    return F.when(F.min(td) == F.max(td), F.min(td))


def file_trade_dates(rows: DataFrame) -> DataFrame:
    """Each file's own trade date: its one distinct parsed trade date, else NULL.

    Columns: source_file, file_trade_date, distinct_dates, blank_rows, bad_rows.
    A file's rows are first combined by their date text, so each text is
    parsed once and not once a row.
    """
    td = parse_feed_date("trade_date")
    rows_where = lambda cond: F.sum(F.when(cond, F.col("rows")).otherwise(0))
    return rows.groupBy("source_file", "trade_date").agg(F.count(F.lit(1)).alias("rows")).groupBy("source_file").agg(
        own_trade_date().alias("file_trade_date"),
        F.count_distinct(td).alias("distinct_dates"),
        rows_where(F.col("trade_date").isNull()).alias("blank_rows"),
        rows_where(F.col("trade_date").isNotNull() & td.isNull()).alias("bad_rows"),
    )


def file_dates(ledger: DataFrame, prefixes: dict[str, str] = FEED_PREFIXES) -> DataFrame:
    """One row per report file with its own trade date."""
    return file_trade_dates(feed_files(ledger, prefixes)).select("source_file", "file_trade_date")


def resolve_dates(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Add trade_day (a blank trade_date takes its file's), strip_day and expiry_day to report rows."""
    joined = rows.join(files, "source_file", "left")
    return joined.select(
        *rows.columns,
        F.when(F.col("trade_date").isNull(), F.col("file_trade_date"))
        .otherwise(parse_feed_date("trade_date")).alias("trade_day"),
        parse_feed_date("strip").alias("strip_day"),
        parse_feed_date("expiration_date").alias("expiry_day"),
    )


def resolved_ledger(ledger: DataFrame, prefixes: dict[str, str] = FEED_PREFIXES) -> DataFrame:
    """Feed rows with parsed dates; a blank trade_date takes its file's trade date.

    Adds: feed, trade_day (resolved trade date), strip_day, expiry_day. A
    ledger that is already resolved is returned as it is, so one resolution
    can feed several curves. The per-file dates (one row per report file) are
    joined back on the file name.
    """
    if "trade_day" in ledger.columns:
        return ledger
    return resolve_dates(feed_files(ledger, prefixes), file_dates(ledger, prefixes))
