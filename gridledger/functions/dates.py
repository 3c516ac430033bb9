"""Date and time expressions for the settlement and curve feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Workbook interval labels are naive market wall times in this layout.
LABEL_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The market's clock; price instants are shown in it.
MARKET_ZONE = "US/Central"
# Settlement reports write dates either way, depending on the file.
FEED_DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd")
# Shapes of the two date layouts, checked before parsing so that each value is
# parsed at most once (a failed parse is costly).
US_DATE_SHAPE = r"^\d{1,2}/\d{1,2}/\d{4}$"
ISO_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"
TOTAL_LABEL = "(All)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _label_parsed(lab: Column) -> Column:
    """The label as a zone-less timestamp when it is exactly LABEL_FORMAT, else NULL.

    Digits and separators must stand where LABEL_FORMAT has them; the cast
    then checks the ranges. This is as
    strict as parsing with the pattern and several times cheaper.
    """
    shaped = F.translate(lab, "123456789", "000000000") == "0000-00-00 00:00:00"
    return F.when(shaped, lab.try_cast("timestamp_ntz"))


def label_is_valid(label) -> Column:
    """True when the label is a wall time in LABEL_FORMAT."""
    return _label_parsed(_col(label)).isNotNull()


def _label_error(lab: Column) -> Column:
    return F.raise_error(F.concat(F.lit("unparseable interval label: "), F.coalesce(lab, F.lit("NULL"))))


def label_time(label) -> Column:
    """The label as a zone-less timestamp, or NULL when it is not a LABEL_FORMAT wall time."""
    return _label_parsed(_col(label))


def label_day(label) -> Column:
    """Calendar day of a wall-time label; any other text fails the query."""
    lab = _col(label)
    parsed = _label_parsed(lab)
    return F.when(parsed.isNotNull(), F.to_date(parsed)).otherwise(_label_error(lab))


def parse_us_date(text) -> Column:
    """A date written M/d/yyyy; NULL otherwise."""
    t = _col(text)
    return F.when(t.rlike(US_DATE_SHAPE), F.try_to_date(t, FEED_DATE_FORMATS[0]))


def parse_iso_date(text) -> Column:
    """A date written yyyy-MM-dd; NULL otherwise."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_SHAPE), F.try_to_date(t, FEED_DATE_FORMATS[1]))


def parse_feed_date(text) -> Column:
    """A report date written M/d/yyyy or yyyy-MM-dd; NULL when neither parses."""
    t = _col(text)
    return F.when(t.rlike(US_DATE_SHAPE), F.try_to_date(t, FEED_DATE_FORMATS[0])).when(
        t.rlike(ISO_DATE_SHAPE), F.try_to_date(t, FEED_DATE_FORMATS[1]))


def serial_date_text(text) -> Column:
    """A spreadsheet's day number (45000 is 2023-03-15) as yyyy-MM-dd; any other text as it is."""
    t = _col(text)
    day = F.date_add(F.lit("1899-12-30").cast("date"), F.floor(t.try_cast("double")).cast("int"))
    return F.when(t.rlike(r"^\d+(\.\d+)?$"), F.date_format(day, "yyyy-MM-dd")).otherwise(t)


def parse_instant(text) -> Column:
    """ISO text with an offset (e.g. 2023-03-01T01:00:00.000-06:00) as a UTC instant."""
    return _col(text).cast("timestamp")


def to_market_time(instant, zone: str = MARKET_ZONE) -> Column:
    """The instant as wall time in the market zone, without zone.

    Two instants share the 01:00 wall hour when daylight saving ends, so wall
    time is only for display and grouping by day, never for joining.
    """
    return F.convert_timezone(F.current_timezone(), F.lit(zone), _col(instant))


def market_hours(wall, zone: str = MARKET_ZONE) -> tuple[Column, Column]:
    """The instants at which the market's clock shows the full hour of a zone-less wall time.

    They are equal but for the hour that the clock repeats in autumn, and NULL
    for the hour that it skips in spring.
    """
    hour = F.date_trunc("hour", _col(wall)).cast("timestamp_ntz")
    first = F.convert_timezone(F.lit(zone), F.current_timezone(), hour).cast("timestamp")
    shows = lambda instant: to_market_time(instant, zone) == hour
    second = first + F.expr("INTERVAL 1 HOUR")
    return F.when(shows(first), first), F.when(shows(second), second).when(shows(first), first)


def month_start(d) -> Column:
    return F.trunc(_col(d), "month")


def next_month_start(d) -> Column:
    """First day of the month after d, even when d is itself a first."""
    return F.add_months(F.trunc(_col(d), "month"), 1)


def us_date_text(d) -> Column:
    return F.date_format(_col(d), "M/d/yyyy")


def snapshot_label(d) -> Column:
    return F.date_format(_col(d), "MM_dd_yyyy")
