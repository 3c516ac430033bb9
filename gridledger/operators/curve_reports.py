"""Reports over the curve history: day-on-day change, snapshots, pairs, coverage and file winners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.functions import month_start
from gridledger.operators.curves import Instrument, mapped_lines, winning_lines


def curve_day_change(points: DataFrame) -> DataFrame:
    """Change of every curve point against the previous settlement of the same series and strip.

    A window per (series, strip) ordered by trade date; its size is the
    number of trade dates quoting that strip.
    """
    w = Window.partitionBy("series", "strip").orderBy("trade_date")
    change = (F.col("price") - F.col("prev_price")).cast("decimal(18,6)")
    return points.select(
        "series", "strip", "trade_date", "price",
        F.lag("trade_date").over(w).alias("prev_trade_date"),
        F.lag("price").over(w).alias("prev_price"),
    ).withColumn("change", change).withColumn("unchanged", F.col("change") == 0)


def outright_gas_curves(gas_wide: DataFrame, instruments: list[Instrument]) -> DataFrame:
    """Benchmark plus basis for each basis curve of the gas table."""
    bench = next(i.column_name for i in instruments if i.role == "benchmark")
    basis = [i.column_name for i in instruments if i.feed == "gas" and i.role == "basis"]
    return gas_wide.select(
        "trade_date", "strip",
        *[(F.col(bench) + F.col(b)).cast("decimal(18,6)").alias(b) for b in basis],
    )


def latest_curve_snapshot(points: DataFrame) -> DataFrame:
    """Every row of each series on its latest trade date.

    The latest date per series is a partial aggregation with one row per
    configured series, so it is broadcast back; no window spans a series.
    """
    latest = points.groupBy("series").agg(F.max("trade_date").alias("trade_date"))
    return points.join(F.broadcast(latest), ["series", "trade_date"]).select("series", "strip", "trade_date", "price")


def peak_offpeak_pairs(spark: SparkSession, points: DataFrame, instruments: list[Instrument]) -> DataFrame:
    """Peak and off-peak prices of each power hub side by side, with their spread.

    A pair is a peak instrument and the off-peak instrument whose hub is the
    peak hub plus ' Off-Peak'; hubs with only one of them are left out. A full outer pairing, computed as one
    conditional aggregation.
    """
    peaks = {i.hub: i for i in instruments if i.feed == "power" and i.role == "peak"}
    sides = []
    for i in instruments:
        if i.feed != "power":
            continue
        if i.role == "peak":
            sides.append((i.column_name, i.hub, "peak"))
        elif i.role == "off_peak" and i.hub.endswith(" Off-Peak") and i.hub[: -len(" Off-Peak")] in peaks:
            sides.append((i.column_name, i.hub[: -len(" Off-Peak")], "off_peak"))
    paired = {hub for _, hub, side in sides if side == "off_peak"}
    sides = [side for side in sides if side[1] in paired]
    pairs = spark.createDataFrame(sides, "series string, hub string, side string")
    # One row per configured power instrument.
    p = points.where(F.col("feed") == "power").join(F.broadcast(pairs), "series")
    g = p.groupBy("trade_date", "hub", "strip").agg(
        F.max(F.when(F.col("side") == "peak", F.col("price"))).alias("peak"),
        F.max(F.when(F.col("side") == "off_peak", F.col("price"))).alias("off_peak"),
    )
    return g.withColumn("spread", (F.col("peak") - F.col("off_peak")).cast("decimal(18,6)"))


def latest_file_wins(ledger: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per curve key, the winning report file and how many files competed."""
    lines = mapped_lines(ledger, instruments).where(F.col("trade_date").isNotNull() & F.col("strip").isNotNull())
    # One row per key and file first (a hash aggregation), then the pick among a key's few files.
    files = lines.select("feed", "trade_date", "strip", "source_file", "file_mtime").distinct()
    g = files.groupBy("feed", "trade_date", "strip").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.max(F.struct("file_mtime", "source_file")).alias("w"),
    )
    return g.select(
        "feed", "trade_date", "strip",
        F.col("w.source_file").alias("source_file"), F.col("w.file_mtime").alias("file_mtime"), "candidates",
    )


def _month_index(d):
    return F.year(d) * 12 + F.month(d)


def curve_coverage(ledger: DataFrame, instruments: DataFrame) -> DataFrame:
    """Shape of each priced curve per trade date: ends, count, interior gaps, late start.

    Power curves (capacity excepted) should start in the trade month; gas
    and capacity in the month after.
    """
    w = winning_lines(mapped_lines(ledger, instruments)).where(F.col("price").isNotNull())
    g = w.groupBy("feed", "trade_date", "series", "role").agg(
        F.min("strip").alias("first_strip"),
        F.max("strip").alias("last_strip"),
        F.count(F.lit(1)).alias("priced_strips"),
        F.count_distinct(_month_index(F.col("strip"))).alias("months"),
    )
    span = _month_index(F.col("last_strip")) - _month_index(F.col("first_strip")) + 1
    expected_start = F.when(
        (F.col("feed") == "power") & (F.col("role") != "capacity"), F.trunc("trade_date", "month")
    ).otherwise(F.add_months(F.trunc("trade_date", "month"), 1))
    return g.select(
        "feed", "trade_date", "series", "first_strip", "last_strip", "priced_strips",
        (span - F.col("months")).cast("long").alias("gaps"),
        (F.col("first_strip") > expected_start).alias("starts_late"),
    )


def curve_history_retention(ledger: DataFrame, instruments: DataFrame, full_months: int = 12) -> DataFrame:
    """Which trade dates of the power and gas histories to keep: all recent ones, then only month-ends.

    tier is 'full' in the month of the feed's latest trade date and the
    months before it, ``full_months`` in all; before them 'month_end' for a
    month's last trade date and 'drop' for the others. strips counts the
    history's rows on the date. Windows see one row per trade date.
    """
    days = winning_lines(mapped_lines(ledger, instruments)).groupBy("feed", "trade_date").agg(
        F.count_distinct("strip").alias("strips"))
    latest = F.max("trade_date").over(Window.partitionBy("feed"))
    month_end = F.max("trade_date").over(Window.partitionBy("feed", month_start("trade_date")))
    tier = F.when(F.col("trade_date") >= F.add_months(month_start(latest), 1 - full_months), "full").when(
        F.col("trade_date") == month_end, "month_end").otherwise("drop")
    return days.select("feed", "trade_date", tier.alias("tier"), "strips")
