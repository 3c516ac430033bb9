"""Forward curves: settlement report lines become keyed curve points and wide curve panels."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.functions import guard, us_date_text
from gridledger.sources.ledger import FEED_PREFIXES, feed_files, file_dates, resolve_dates

CURVE_KEY = ["trade_date", "strip"]
MOST_BROADCAST = 10_000


@dataclass(frozen=True)
class Instrument:
    column_name: str
    hub: str
    product: str
    feed: str
    role: str
    position: int


def instrument_list(instruments: DataFrame, feed: str | None = None) -> list[Instrument]:
    """The configured instruments, in column order, for building output columns."""
    df = instruments if feed is None else instruments.where(F.col("feed") == feed)
    out = [Instrument(r.column_name, r.hub, r.product, r.feed, r.role, int(r.position)) for r in df.collect()]
    return sorted(out, key=lambda i: (i.feed != "power", i.position))


def instrument_frame(spark: SparkSession, inst: list[Instrument]) -> DataFrame:
    """The configured instruments as a table.

    Spark plans an Arrow table as local rows; a list of tuples would start Python workers to read them.
    """
    text = {"feed": "feed", "hub": "hub", "product": "product", "series": "column_name", "role": "role"}
    columns = {name: pa.array([getattr(i, source) for i in inst], pa.string()) for name, source in text.items()}
    return spark.createDataFrame(pa.table(columns | {"position": pa.array([i.position for i in inst], pa.int32())}))


def of_instruments(lines: DataFrame, inst: list[Instrument]) -> DataFrame:
    """Lines (with feed, hub and product) of configured instruments, with series, role and position.

    Hubs and products are filtered where the lines are read. The configuration is broadcast as
    long as it has no more than ``MOST_BROADCAST`` instruments, so lines are never shuffled by
    their few, unevenly used hubs and products.
    """
    known = instrument_frame(lines.sparkSession, inst)
    listed = F.col("hub").isin(sorted({i.hub for i in inst if i.hub})) & F.col("product").isin(sorted({i.product for i in inst if i.product}))
    return lines.where(listed).join(F.broadcast(known) if len(inst) <= MOST_BROADCAST else known, ["feed", "hub", "product"])


def mapped_lines(ledger: DataFrame, instruments: DataFrame, prefixes: dict[str, str] = FEED_PREFIXES,
                 inst: list[Instrument] | None = None, files: DataFrame | None = None) -> DataFrame:
    """Report lines whose exact (feed, hub, product) is a configured instrument.

    ``inst`` may pass the already collected instrument list. Lines that are
    already mapped are only narrowed to the feeds of ``inst``, so one mapping
    can feed several curves. ``files`` may pass each file's own trade date
    (source_file, file_trade_date) if it is known. Columns: feed,
    source_file, file_mtime, sheet_row, trade_date, strip, series, role,
    position, price, expiry.
    """
    inst = inst if inst is not None else instrument_list(instruments)
    if "series" in ledger.columns:
        return ledger.where(F.col("feed").isin(sorted({i.feed for i in inst if i.feed})))
    if "trade_day" in ledger.columns:
        lines = of_instruments(ledger, inst)
    else:
        # Unmapped hubs and products are most report lines: drop them before parsing any date.
        mapped = of_instruments(feed_files(ledger, prefixes), inst)
        dates = file_dates(ledger, prefixes) if files is None else files.select("source_file", "file_trade_date")
        lines = resolve_dates(mapped, dates)
    return lines.select(
        "feed", "source_file", "file_mtime", "sheet_row",
        F.col("trade_day").alias("trade_date"),
        F.col("strip_day").alias("strip"),
        "series", "role", "position",
        F.col("settlement_price").alias("price"),
        F.col("expiry_day").alias("expiry"),
    )


def winning_lines(lines: DataFrame) -> DataFrame:
    """Lines of the winning file per (feed, trade_date, strip), one per series.

    The latest file with a mapped line for a key wins (file_mtime, then
    source_file). Verbatim copies (same sheet_row) collapse; one instrument
    quoted on two sheet rows of one file for one strip fails the query,
    whatever trade dates the rows carry. The lines are shuffled by file and
    strip for the checks within a report, then by trade date and strip for the
    winner and any later pivot. Both keys grow in number with the reports, so
    no task's share grows with the history.
    """
    keyed = lines.where(F.col("trade_date").isNotNull() & F.col("strip").isNotNull())
    keyed = keyed.repartition("source_file", "strip")
    # role and position follow from series; grouping by them keeps this a hash aggregation.
    per_line = keyed.groupBy("feed", "trade_date", "strip", "source_file", "file_mtime", "series", "role",
                             "position").agg(
        F.min("sheet_row").alias("first_row"),
        F.max("sheet_row").alias("last_row"),
        F.max("price").alias("price"),
        F.max("expiry").alias("expiry"),
    )
    quotes = F.count(F.lit(1)).over(Window.partitionBy("feed", "strip", "source_file", "series"))
    checked = guard(
        per_line.withColumn("quotes", quotes),
        (F.col("first_row") != F.col("last_row")) | (F.col("quotes") > 1),
        "a mapped instrument is repeated for one strip within one settlement report",
    )
    file_rank = F.struct("file_mtime", "source_file")
    w = Window.partitionBy("feed", "trade_date", "strip")
    by_curve = checked.repartition("trade_date", "strip")
    return by_curve.withColumn("winner", F.max(file_rank).over(w)).where(file_rank == F.col("winner")).drop(
        "winner", "first_row", "last_row", "quotes"
    )


def curve_points(ledger: DataFrame, instruments: DataFrame) -> DataFrame:
    """Long-form curve history: trade_date, series, strip, feed, price, source_file."""
    w = winning_lines(mapped_lines(ledger, instruments))
    return w.select("trade_date", "series", "strip", "feed", "price", "source_file")


def primary_key(trade_date="trade_date", strip="strip"):
    """The text key of a curve row: both dates as M/d/yyyy joined by '-'."""
    return F.concat(us_date_text(trade_date), F.lit("-"), us_date_text(strip))


def pivot_curves(winners: DataFrame, instruments: list[Instrument], expiry_of: str | None = None,
                 keys: tuple[str, ...] = ("feed", "trade_date", "strip"), with_source: bool = False) -> DataFrame:
    """Wide curves: one row per key, one price column per instrument in map order.

    A conditional aggregation over the winners (like a pivot with listed
    values), grouped by the key the winners are already partitioned on.
    ``expiry_of`` names the instrument whose expiry becomes ``<name>_expiration``;
    ``with_source`` adds the winning file's time and name as ``src``.
    """
    aggs = [F.max(F.when(F.col("series") == i.column_name, F.col("price"))).alias(i.column_name) for i in instruments]
    if expiry_of:
        aggs.append(F.max(F.when(F.col("series") == expiry_of, F.col("expiry"))).alias(f"{expiry_of}_expiration"))
    if with_source:
        aggs.append(F.max(F.struct("file_mtime", "source_file")).alias("src"))
    return winners.groupBy(*keys).agg(*aggs)


def feed_curves(ledger: DataFrame, instruments: DataFrame, feed: str, with_source: bool = False) -> DataFrame:
    """Wide curves of one feed, with a primary_key column.

    The gas feed adds the benchmark's expiry. ``with_source`` keeps the
    winning file and its time, which keyed histories use to order loads.
    """
    inst = instrument_list(instruments, feed)
    if not inst:
        raise ValueError(f"no instruments configured for feed {feed!r}")
    benchmark = next((i.column_name for i in inst if i.role == "benchmark"), None)
    lines = mapped_lines(ledger, instruments, inst=inst)
    winners = winning_lines(lines)
    wide = pivot_curves(winners, inst, expiry_of=benchmark, with_source=with_source)
    cols = ["trade_date", "strip"] + [i.column_name for i in inst]
    if benchmark:
        cols.append(f"{benchmark}_expiration")
    cols.append(primary_key().alias("primary_key"))
    if with_source:
        cols += [F.col("src.source_file").alias("source_file"), F.col("src.file_mtime").alias("file_mtime")]
    return wide.select(*cols)


def power_curves(ledger: DataFrame, instruments: DataFrame) -> DataFrame:
    return feed_curves(ledger, instruments, "power")


def gas_curves(ledger: DataFrame, instruments: DataFrame) -> DataFrame:
    return feed_curves(ledger, instruments, "gas")


def curve_history_panel(ledger: DataFrame, instruments: DataFrame) -> DataFrame:
    """All power and gas curves on one (trade_date, strip) panel.

    Equal to a full outer join of the two wide tables, computed as one
    conditional aggregation over both feeds' winners: one scan, one shuffle.
    """
    inst = instrument_list(instruments)
    benchmark = next((i.column_name for i in inst if i.role == "benchmark"), None)
    winners = winning_lines(mapped_lines(ledger, instruments, inst=inst))
    wide = pivot_curves(winners, inst, expiry_of=benchmark, keys=("trade_date", "strip"))
    cols = ["trade_date", "strip"] + [i.column_name for i in inst]
    if benchmark:
        cols.append(f"{benchmark}_expiration")
    return wide.select(*cols)


def long_curves(ledger: DataFrame, instruments: DataFrame) -> DataFrame:
    """Power and gas curves in long form: trade_date, strip, series, price (NULL prices kept).

    Equal to unpivoting each feed's wide curves, but both feeds come from one
    scan and one shuffle: the winners of both feeds are pivoted once by
    (feed, trade_date, strip) and unpivoted, keeping each series of its own
    feed.
    """
    inst = instrument_list(instruments)
    winners = winning_lines(mapped_lines(ledger, instruments, inst=inst))
    wide = pivot_curves(winners, inst)
    names = [i.column_name for i in inst]
    long = wide.unpivot(["feed", "trade_date", "strip"], names, "series", "price")
    feed_of_series = F.create_map(*[x for i in inst for x in (F.lit(i.column_name), F.lit(i.feed))])
    return long.where(feed_of_series[F.col("series")] == F.col("feed")).select("trade_date", "strip", "series", "price")
