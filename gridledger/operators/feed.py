"""Model feed: forward strips cut from the prompt month, benchmark expiry and the prompt roll."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions import month_start, next_month_start, ratio
from gridledger.operators.curves import Instrument
from gridledger.sources.ledger import resolved_ledger

# The model's input curves, in the order the model lays them out.
MODEL_SERIES = ["ad_hub_on_peak", "ad_hub_off_peak", "henry_hub", "eastern_gas_south", "tgp_z4_200l"]


def unpivot_curves(wide: DataFrame, series: list[str]) -> DataFrame:
    """Unpivot wide curves to (trade_date, strip, series, price); NULL prices stay rows."""
    return wide.unpivot(["trade_date", "strip"], series, "series", "price")


def forward_rows(long: DataFrame) -> DataFrame:
    """Rows with strip on or after the prompt month (first of the month after the trade date)."""
    start = next_month_start("trade_date")
    return long.where(F.col("strip") >= start).withColumn("start", start)


def benchmark_expiries(ledger: DataFrame, instruments: list[Instrument]) -> DataFrame:
    """Latest benchmark contract expiry per calendar month, over all gas history.

    Searched across every gas report and trade date, before any trade-date
    filter. One row per month: trade_month, expiry_date.
    """
    bench = [i for i in instruments if i.role == "benchmark"]
    if not bench:
        raise ValueError("no benchmark instrument configured")
    b = bench[0]
    rows = resolved_ledger(ledger).where(
        (F.col("feed") == b.feed) & (F.col("hub") == b.hub) & (F.col("product") == b.product)
        & F.col("expiry_day").isNotNull()
    )
    return rows.groupBy(month_start("expiry_day").alias("trade_month")).agg(F.max("expiry_day").alias("expiry_date"))


def with_roll(rows: DataFrame, expiries: DataFrame) -> DataFrame:
    """Add expiry_date and rolled (trade date strictly after its month's benchmark expiry).

    The expiry table has one row per calendar month, a bounded size, so it is
    broadcast.
    """
    e = F.broadcast(expiries)
    joined = rows.join(e, month_start(rows["trade_date"]) == e["trade_month"], "left").drop("trade_month")
    return joined.withColumn("rolled", F.coalesce(F.col("trade_date") > F.col("expiry_date"), F.lit(False)))


def wide_to_long(power_wide: DataFrame, gas_wide: DataFrame, power_series: list[str],
                 gas_series: list[str]) -> DataFrame:
    """Both wide curve tables (for example stored histories) in long form; each keeps its own dates."""
    return unpivot_curves(power_wide, power_series).unionByName(unpivot_curves(gas_wide, gas_series))


def model_rows(long: DataFrame, expiries: DataFrame, benchmark: str, series: list[str] = MODEL_SERIES) -> DataFrame:
    """Forward rows of the model series with roll flags; the dropped prompt row is marked.

    Columns: trade_date, series, strip, price, start, expiry_date, rolled, dropped.
    """
    rows = forward_rows(long.where(F.col("series").isin(series)))
    rows = with_roll(rows, expiries)
    dropped = (F.col("series") == benchmark) & F.col("rolled") & (F.col("strip") == F.col("start"))
    return rows.withColumn("dropped", dropped)


def slot(strip="strip", start="start"):
    """Whole months from the prompt month to the strip, 0-based; gaps never shift later strips."""
    return F.months_between(F.col(strip), F.col(start)).cast("int")


def model_feed(long: DataFrame, expiries: DataFrame, benchmark: str, series: list[str] = MODEL_SERIES) -> DataFrame:
    """The model's input curves: trade_date, series, slot, strip, price."""
    rows = model_rows(long, expiries, benchmark, series).where(~F.col("dropped"))
    return rows.select("trade_date", "series", slot().alias("slot"), "strip", "price")


def carry_expired_prompt(long: DataFrame, expiries: DataFrame, benchmark: str,
                         series: list[str] = MODEL_SERIES) -> DataFrame:
    """Model feed plus, after expiry, the prompt slot filled with the last price settled before.

    For a dropped benchmark prompt row, the carried price is the benchmark's
    price for that strip on the latest earlier trade date where that row was
    kept and priced. One pass: a window per (series, strip) ordered by trade
    date (one row per trade date quoting that strip) carries the last kept
    price, and the dropped rows become slot 0 with that price.
    """
    rows = model_rows(long, expiries, benchmark, series)
    w = Window.partitionBy("series", "strip").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    kept_price = F.when(~F.col("dropped") & (F.col("series") == benchmark), F.col("price"))
    rows = rows.withColumn("carry_price", F.last(kept_price, ignorenulls=True).over(w))
    return rows.select(
        "trade_date", "series",
        F.when(F.col("dropped"), F.lit(0)).otherwise(slot()).alias("slot"),
        "strip",
        F.when(F.col("dropped"), F.col("carry_price")).otherwise(F.col("price")).alias("price"),
        F.col("dropped").alias("carried"),
    )


def forward_strip(long: DataFrame) -> DataFrame:
    """Every curve from the prompt month onward: trade_date, series, strip, price."""
    return forward_rows(long).select("trade_date", "series", "strip", "price")


def roll_prompt(gas_wide: DataFrame, expiries: DataFrame, benchmark: str) -> DataFrame:
    """Per gas trade date: prompt strip, expiry, whether it rolled, prompt price and first kept strip."""
    long = unpivot_curves(gas_wide, [benchmark])
    start = next_month_start("trade_date")
    per_day = long.groupBy("trade_date").agg(
        F.max(F.when(F.col("strip") == start, F.col("price"))).alias("prompt_price"),
        F.max(F.when(F.col("strip") == start, F.lit(True))).alias("has_prompt"),
        F.min(F.when(F.col("strip") > start, F.col("strip"))).alias("next_strip"),
    )
    per_day = with_roll(per_day.withColumn("prompt_strip", next_month_start("trade_date")), expiries)
    first_kept = (
        F.when(F.col("has_prompt") & ~F.col("rolled"), F.col("prompt_strip")).otherwise(F.col("next_strip"))
    )
    return per_day.select(
        "trade_date", "prompt_strip", "expiry_date", "rolled", "prompt_price", first_kept.alias("first_kept_strip")
    )


def benchmark_expiry_report(ledger: DataFrame, expiries: DataFrame, benchmark_feed: str = "gas") -> DataFrame:
    """Per month holding a gas trade date: governing expiry, trade dates and how many fall after it."""
    days = resolved_ledger(ledger).where((F.col("feed") == benchmark_feed) & F.col("trade_day").isNotNull())
    days = days.select(F.col("trade_day").alias("trade_date")).distinct()
    months = days.withColumn("trade_month", month_start("trade_date"))
    # One expiry row per calendar month: bounded, so broadcast.
    j = months.join(F.broadcast(expiries), "trade_month", "left")
    return j.groupBy("trade_month").agg(
        F.max("expiry_date").alias("expiry_date"),
        F.count(F.lit(1)).alias("trade_dates"),
        F.count(F.when(F.col("trade_date") > F.col("expiry_date"), 1)).alias("rolled_dates"),
    )


def prompt_strip(benchmark: str) -> Column:
    """The month after the trade date; for the benchmark one later once its contract expired (``with_roll`` rows)."""
    start = next_month_start("trade_date")
    return F.when((F.col("series") == benchmark) & F.col("rolled"), F.add_months(start, 1)).otherwise(start)


def prompt_month_series(long: DataFrame, expiries: DataFrame, benchmark: str) -> DataFrame:
    """Front-month price per series and trade date; the benchmark moves one month on after expiry."""
    rows = with_roll(long, expiries)
    priced = rows.withColumn("target", prompt_strip(benchmark)).groupBy("series", "trade_date", "target").agg(
        F.max(F.when(F.col("strip") == F.col("target"), F.col("price"))).alias("price")
    )
    return priced.select("series", "trade_date", F.col("target").alias("strip"), "price")


def daily_curve_report(long: DataFrame, expiries: DataFrame, benchmark: str) -> DataFrame:
    """Each curve's prompt price, its change since the last settlement, and two forward averages.

    prompt_change compares the same strip on the curve's previous trade date,
    so a roll to a new prompt month is no price change. next_12 averages the
    twelve months from the prompt on, next_year the next calendar year; both are
    NULL unless all twelve months are priced.
    """
    quoted = Window.partitionBy("series", "strip").orderBy("trade_date")
    before = F.lag(F.struct("trade_date", "price")).over(quoted)
    rows = with_roll(long.withColumn("before", before), expiries).withColumn("prompt_strip", prompt_strip(benchmark))
    is_prompt = F.col("strip") == F.col("prompt_strip")
    january = F.add_months(F.trunc("trade_date", "year"), 12)

    def year_from(first: Column) -> Column:
        within = (F.col("strip") >= first) & (F.col("strip") < F.add_months(first, 12)) & (F.col("strip") == month_start("strip"))
        price = F.when(within, F.col("price"))
        return F.when(F.count(price) == 12, ratio(F.sum(price), F.count(price)))

    days = rows.groupBy("series", "trade_date", "prompt_strip").agg(
        F.max(F.when(is_prompt, F.col("price"))).alias("prompt_price"),
        F.max(F.when(is_prompt, F.col("before"))).alias("before"),
        year_from(F.col("prompt_strip")).alias("next_12"), year_from(january).alias("next_year"))
    last_date = F.lag("trade_date").over(Window.partitionBy("series").orderBy("trade_date"))
    change = F.when(F.col("before.trade_date") == last_date, F.col("prompt_price") - F.col("before.price"))
    return days.select("trade_date", "series", "prompt_strip", "prompt_price", change.cast("decimal(18,6)").alias("prompt_change"),
                       "next_12", "next_year")
