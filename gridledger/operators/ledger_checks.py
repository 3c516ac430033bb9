"""Checks on the cleared settlement reports: files, date formats, key violations, mapping, corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions import parse_feed_date
from gridledger.functions.dates import parse_iso_date, parse_us_date
from gridledger.functions.groups import by_file
from gridledger.sources.ledger import CORRECTED_MARKER, FEED_PREFIXES, feed_files, file_trade_dates, resolved_ledger

LINE_IDENTITY = ["hub", "product", "option_type", "strike", "strip"]


def select_feed_files(ledger: DataFrame, prefixes: dict[str, str] = FEED_PREFIXES) -> DataFrame:
    """The report files each feed reads, chosen by exact name prefix, with time and row count."""
    files = feed_files(ledger, prefixes).groupBy("source_file", "feed").agg(
        F.max("file_mtime").alias("file_mtime"), F.count(F.lit(1)).alias("rows")
    )
    return files.withColumn("corrected", F.col("source_file").contains(CORRECTED_MARKER))


def ledger_date_formats(ledger: DataFrame) -> DataFrame:
    """Per report file: how its date text is written and which values fail to parse."""
    values = ledger.select(
        "source_file",
        F.explode(F.array(
            F.struct(F.lit("trade_date").alias("field"), F.col("trade_date").alias("text")),
            F.struct(F.lit("strip").alias("field"), F.col("strip").alias("text")),
            F.struct(F.lit("expiration_date").alias("field"), F.col("expiration_date").alias("text")),
        )).alias("v"),
    ).select("source_file", "v.field", "v.text")
    us = parse_us_date("text")
    iso = parse_iso_date("text")
    g = values.groupBy("source_file").agg(
        F.count(us).alias("us_values"),
        F.count(iso).alias("iso_values"),
        F.count(F.when(F.col("text").isNotNull() & us.isNull() & iso.isNull(), 1)).alias("bad_values"),
        F.count(F.when((F.col("field") == "trade_date") & F.col("text").isNull(), 1)).alias("blank_trade_dates"),
        F.count(F.when(
            (F.col("field") == "strip") & F.coalesce(us, iso).isNotNull()
            & (F.dayofmonth(F.coalesce(us, iso)) != 1), 1)).alias("strips_not_first"),
    )
    fmt = (
        F.when((F.col("us_values") > 0) & (F.col("iso_values") > 0), F.lit("mixed"))
        .when(F.col("us_values") > 0, F.lit("us"))
        .when(F.col("iso_values") > 0, F.lit("iso"))
    )
    return g.select("source_file", fmt.alias("format"), "us_values", "iso_values", "bad_values",
                    "blank_trade_dates", "strips_not_first")


def ledger_trade_date_fill(ledger: DataFrame) -> DataFrame:
    """Each report's own trade date and the blank trade-date cells it fills."""
    f = file_trade_dates(ledger)
    return f.select("source_file", F.col("file_trade_date").alias("trade_date"), "distinct_dates", "blank_rows", "bad_rows")


def ledger_key_violations(ledger: DataFrame, instruments: DataFrame) -> DataFrame:
    """Contract lines repeated within a report, or without a usable strip.

    Identities compare exactly with NULLs equal (grouping does that); the
    strip compares as a parsed date.
    """
    lines = by_file(ledger.select("source_file", *LINE_IDENTITY, "settlement_price"), ledger.count()).withColumn(
        "strip", parse_feed_date("strip"))
    g = lines.groupBy("source_file", *LINE_IDENTITY).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct("settlement_price")
         + F.max(F.when(F.col("settlement_price").isNull(), 1).otherwise(0))).alias("distinct_prices"),
    ).where((F.col("rows") > 1) | F.col("strip").isNull())
    imap = instruments.select("hub", "product").distinct().withColumn("mapped", F.lit(True))
    j = g.join(imap, ["hub", "product"], "left")
    return j.select(
        "source_file", *LINE_IDENTITY, "rows", F.col("distinct_prices").cast("long").alias("distinct_prices"),
        F.coalesce(F.col("mapped"), F.lit(False)).alias("mapped"),
    )


def ledger_unmapped_instruments(ledger: DataFrame, instruments: DataFrame,
                                prefixes: dict[str, str] = FEED_PREFIXES) -> DataFrame:
    """Hub and product labels the instrument map misses, flagging near-misses of mapped labels."""
    rows = feed_files(ledger, prefixes)
    imap = instruments.select("feed", "hub", "product", "column_name")
    g = rows.groupBy("feed", "hub", "product").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file").alias("files")
    )
    unmapped = g.join(imap.select("feed", "hub", "product"), ["feed", "hub", "product"], "left_anti")
    norm = imap.select(
        "feed",
        F.lower(F.trim("hub")).alias("nhub"),
        F.lower(F.trim("product")).alias("nproduct"),
        "column_name",
    ).groupBy("feed", "nhub", "nproduct").agg(F.min("column_name").alias("near_match"))
    j = unmapped.join(
        norm,
        (unmapped["feed"] == norm["feed"])
        & (F.lower(F.trim(unmapped["hub"])) == norm["nhub"])
        & (F.lower(F.trim(unmapped["product"])) == norm["nproduct"]),
        "left",
    )
    return j.select(unmapped["feed"], "hub", "product", "rows", "files", "near_match")


def corrected_file_diff(ledger: DataFrame) -> DataFrame:
    """Lines a corrected report changed, added or removed against its original.

    Lines are identified by hub, product, option_type, strike and parsed
    strip with NULLs equal; verbatim repeats count once. One full outer
    null-safe equi-join between corrected and original lines.
    """
    lines = ledger.select(
        "source_file", "hub", "product", "option_type", "strike",
        parse_feed_date("strip").alias("strip"), "settlement_price",
    ).distinct()
    corrected = lines.where(F.col("source_file").contains(CORRECTED_MARKER)).select(
        F.col("source_file").alias("c_file"),
        F.regexp_replace("source_file", CORRECTED_MARKER, "").alias("o_name"),
        *[F.col(c).alias("c_" + c) for c in LINE_IDENTITY],
        F.col("settlement_price").alias("corrected_price"),
    )
    # One row per corrected report.
    pairs = corrected.select(F.col("c_file").alias("p_file"), F.col("o_name").alias("p_name")).distinct()
    originals = lines.join(pairs, F.col("source_file") == F.col("p_name")).select(
        F.col("p_file").alias("o_file"), *[F.col(c).alias("o_" + c) for c in LINE_IDENTITY],
        F.col("settlement_price").alias("original_price"),
    )
    cond = F.col("c_file") == F.col("o_file")
    for c in LINE_IDENTITY:
        cond = cond & F.col("c_" + c).eqNullSafe(F.col("o_" + c))
    j = corrected.join(originals, cond, "full")
    change = (
        F.when(F.col("c_file").isNull(), F.lit("removed"))
        .when(F.col("o_file").isNull(), F.lit("added"))
        .when(~F.col("original_price").eqNullSafe(F.col("corrected_price")), F.lit("changed"))
    )
    out = j.select(
        F.coalesce(F.col("c_file"), F.col("o_file")).alias("source_file"),
        *[F.coalesce(F.col("c_" + c), F.col("o_" + c)).alias(c) for c in LINE_IDENTITY],
        "original_price", "corrected_price", change.alias("change"),
    )
    return out.where(F.col("change").isNotNull())


def trade_date_gaps(ledger: DataFrame, prefixes: dict[str, str] = FEED_PREFIXES) -> DataFrame:
    """Weekdays in the loaded period on which a feed delivered no report (no holiday calendar)."""
    covered = resolved_ledger(ledger, prefixes).where(F.col("trade_day").isNotNull()).select(
        "feed", F.col("trade_day").alias("missing_date")
    ).distinct()
    bounds = covered.agg(F.min("missing_date").alias("lo"), F.max("missing_date").alias("hi"))
    feeds = F.array(*[F.lit(f) for f in prefixes])
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("missing_date")).select(
        F.explode(feeds).alias("feed"), "missing_date"
    )
    weekdays = days.where(~F.dayofweek("missing_date").isin(1, 7))
    return weekdays.join(covered, ["feed", "missing_date"], "left_anti")
