"""Declared schemas of the input tables and a reader that enforces them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE = T.DecimalType(18, 6)

SCHEMAS: dict[str, T.StructType] = {
    "plants": T.StructType([
        T.StructField("plant_id", T.LongType()),
        T.StructField("plant_code", T.StringType()),
        T.StructField("plant_name", T.StringType()),
        T.StructField("node_location", T.StringType()),
        T.StructField("hub_location", T.StringType()),
        T.StructField("fuel", T.StringType()),
        T.StructField("capacity_mw", PRICE),
        T.StructField("commercial_date", T.DateType()),
        T.StructField("retired_date", T.DateType()),
        T.StructField("market_timezone", T.StringType()),
    ]),
    "revenue_intervals": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet_row", T.IntegerType()),
        T.StructField("plant_id", T.LongType()),
        T.StructField("interval_label", T.StringType()),
        T.StructField("amount", PRICE),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
    "generation_intervals": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet_row", T.IntegerType()),
        T.StructField("plant_id", T.LongType()),
        T.StructField("interval_label", T.StringType()),
        T.StructField("output_mw", PRICE),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
    "price_responses": T.StructType([
        T.StructField("response_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("location_ids", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "cleared_settlements": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("file_mtime", T.TimestampNTZType()),
        T.StructField("sheet_row", T.IntegerType()),
        T.StructField("trade_date", T.StringType()),
        T.StructField("hub", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("strip", T.StringType()),
        T.StructField("option_type", T.StringType()),
        T.StructField("strike", PRICE),
        T.StructField("settlement_price", PRICE),
        T.StructField("expiration_date", T.StringType()),
    ]),
    "mail_messages": T.StructType([
        T.StructField("folder", T.StringType()),
        T.StructField("message_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("subject", T.StringType()),
        T.StructField("attachments", T.ArrayType(T.StructType([
            T.StructField("name", T.StringType()),
            T.StructField("content", T.BinaryType()),
        ]))),
    ]),
    "plant_workbooks": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("plant_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "price_exchanges": T.StructType([
        T.StructField("exchange_id", T.LongType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("location_ids", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "report_workbooks": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("file_mtime", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "instrument_map": T.StructType([
        T.StructField("column_name", T.StringType()),
        T.StructField("hub", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ]),
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (columns in declared order)."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
