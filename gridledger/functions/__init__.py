"""Column expressions shared by the jobs: date parsing, market time, keys and guards."""

from gridledger.functions.dates import (
    LABEL_FORMAT,
    MARKET_ZONE,
    label_day,
    label_is_valid,
    label_time,
    market_hours,
    month_start,
    next_month_start,
    parse_feed_date,
    parse_instant,
    parse_iso_date,
    parse_us_date,
    serial_date_text,
    to_market_time,
    us_date_text,
    snapshot_label,
)
from gridledger.functions.checks import guard, ratio

__all__ = [
    "LABEL_FORMAT",
    "MARKET_ZONE",
    "label_day",
    "label_is_valid",
    "label_time",
    "market_hours",
    "month_start",
    "next_month_start",
    "parse_feed_date",
    "parse_instant",
    "parse_iso_date",
    "parse_us_date",
    "serial_date_text",
    "to_market_time",
    "us_date_text",
    "snapshot_label",
    "guard",
    "ratio",
]
