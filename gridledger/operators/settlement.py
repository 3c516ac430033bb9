"""Daily plant settlement: interval sheets and hourly prices become one row per plant and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions import label_day, ratio, to_market_time
from gridledger.functions.dates import TOTAL_LABEL
from gridledger.sources import prices as price_source

SETTLEMENT_COLUMNS = [
    "plant_id", "date", "gen_revenue", "gen_mw", "gen_mw_max",
    "lmp_min", "lmp_realized", "lmp_max", "basis",
]


def interval_rows(sheet: DataFrame, measure: str | Column) -> DataFrame:
    """Interval rows of a sheet with their day.

    '(All)' grand-total rows and blank labels are dropped wherever they
    appear; any other label must be a wall time, or the query fails.
    Columns: plant_id, source_file, received_at, date, value.
    """
    lab = F.col("interval_label")
    rows = sheet.where(lab.isNotNull() & (lab != F.lit(TOTAL_LABEL)))
    return rows.select(
        "plant_id", "source_file", "received_at",
        label_day(lab).alias("date"),
        (F.col(measure) if isinstance(measure, str) else measure).alias("value"),
    )


def latest_workbook_daily(sheet: DataFrame, measure: str) -> DataFrame:
    """Per plant and day, sum and peak over the rows of the latest workbook holding that day.

    The latest workbook has the greatest received_at, then source_file; a
    re-sent workbook therefore replaces the original's days whole. Rows are
    first reduced per workbook and day (partial aggregation keeps the shuffle
    to one row per workbook-day), then the latest workbook is picked per day.
    Columns: plant_id, date, total (0 when every value is NULL), peak, rows,
    readings (non-NULL values).
    """
    per_book = interval_rows(sheet, measure).groupBy("plant_id", "date", "received_at", "source_file").agg(
        F.sum("value").alias("total"),
        F.max("value").alias("peak"),
        F.count(F.lit(1)).alias("rows"),
        F.count("value").alias("readings"),
    )
    latest = per_book.groupBy("plant_id", "date").agg(
        F.max_by(F.struct("total", "peak", "rows", "readings"), F.struct("received_at", "source_file")).alias("w")
    )
    return latest.select(
        "plant_id", "date",
        F.coalesce(F.col("w.total"), F.lit(0).cast("decimal(18,6)")).cast("decimal(18,6)").alias("total"),
        F.col("w.peak").alias("peak"),
        F.col("w.rows").alias("rows"),
        F.col("w.readings").alias("readings"),
    )


def daily_revenue(revenue: DataFrame) -> DataFrame:
    """Daily credit-positive revenue per plant: plant_id, date, gen_revenue."""
    d = latest_workbook_daily(revenue, "amount")
    return d.select("plant_id", "date", F.col("total").alias("gen_revenue"))


def daily_generation(generation: DataFrame) -> DataFrame:
    """Daily summed and peak telemetered output per plant: plant_id, date, gen_mw, gen_mw_max.

    gen_mw is the plain sum of readings, with no interval-length factor.
    """
    d = latest_workbook_daily(generation, "output_mw")
    return d.select("plant_id", "date", F.col("total").alias("gen_mw"), F.col("peak").alias("gen_mw_max"))


def hourly_basis(responses: DataFrame, plants: DataFrame) -> DataFrame:
    """Hourly node price, hub price and basis per plant, paired on the price instant.

    Columns: plant_id, instant, date (the record's operating day), market_time
    (US Central wall time), hub_lmp, node_lmp, basis.
    """
    h = price_source.plant_hourly(responses, plants)
    return h.select(
        "plant_id", "instant", "date",
        to_market_time("instant").alias("market_time"),
        F.col("hub_lmp"),
        F.col("node_lmp"),
        (F.col("node_lmp") - F.col("hub_lmp")).cast("decimal(18,6)").alias("basis"),
    )


def daily_price_stats(responses: DataFrame, plants: DataFrame) -> DataFrame:
    """Daily lowest and highest node price and mean hourly basis per plant.

    Hours group by the record's date field. basis is the unweighted mean of
    node minus hub over instants where both are priced, summed exactly as a
    decimal and divided as a double.
    """
    h = price_source.plant_hourly(responses, plants)
    spread = F.col("node_lmp") - F.col("hub_lmp")
    return h.groupBy("plant_id", "date").agg(
        F.min("node_lmp").alias("lmp_min"),
        F.max("node_lmp").alias("lmp_max"),
        ratio(F.sum(spread), F.count(spread)).alias("basis"),
    )


def settle(revenue_daily: DataFrame, generation_daily: DataFrame, price_daily: DataFrame) -> DataFrame:
    """Join the daily measures onto the revenue days and add the realized price.

    The three inputs are each hash-partitioned on (plant_id, date) by their
    own final aggregation, so the two left joins add no further shuffle.
    """
    s = revenue_daily.join(generation_daily, ["plant_id", "date"], "left").join(
        price_daily, ["plant_id", "date"], "left"
    )
    return s.select(
        "plant_id", "date", "gen_revenue", "gen_mw", "gen_mw_max", "lmp_min",
        ratio("gen_revenue", "gen_mw").alias("lmp_realized"),
        "lmp_max", "basis",
    )


def daily_settlement(revenue: DataFrame, generation: DataFrame, responses: DataFrame, plants: DataFrame) -> DataFrame:
    """Flagship: one settlement row per plant and revenue day."""
    return settle(
        daily_revenue(revenue),
        daily_generation(generation),
        daily_price_stats(responses, plants),
    )
