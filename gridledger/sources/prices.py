"""Hourly price API responses: parse bodies, pair them with plants, keep one record per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.functions import parse_instant, to_market_time
from gridledger.sources.tables import PRICE

# Shape of a successful response body: {"lmp": [records], "count": n}.
LMP_RECORD = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("rt_lmp", PRICE),
])
BODY_SCHEMA = T.StructType([
    T.StructField("lmp", T.ArrayType(LMP_RECORD)),
    T.StructField("count", T.LongType()),
])


def successful(responses: DataFrame) -> DataFrame:
    """Status-200 responses."""
    return responses.where(F.col("status_code") == 200)


def parsed_body(body="body"):
    """The body parsed with the declared schema; a body that is not one JSON object fails the query.

    A JSON parser stops after the first value it meets. So it is given the body as the first
    element of a list whose second one, written behind the body, holds the body's length: only
    where the parser finds that too was the body one value, from its first character to its last.
    """
    text = F.col(body)
    listed = F.concat(F.lit("["), text, F.lit(',{"count":'), F.length(text).cast("string"), F.lit("}]"))
    checked = lambda found: F.when(
        (F.size(found) == 2) & (found[1]["count"] == F.length(text)), found[0]).otherwise(
        F.raise_error(F.lit("a successful price response is not one JSON object")))
    parsed = F.from_json(F.when(text.isNotNull(), listed), T.ArrayType(BODY_SCHEMA), {"mode": "FAILFAST"})
    return F.when(text.isNotNull(), F.transform(F.array(parsed), checked)[0])


def _typed_records(rows: DataFrame, *carry: str) -> DataFrame:
    """One row per element of ``lmp``, the records of a body, with typed fields.

    The outer form of explode keeps Spark from testing for empty arrays first, which would parse each body twice.
    """
    records = rows.select("response_id", "requested_at", *carry, F.posexplode_outer("lmp").alias("pos", "r")).where("pos IS NOT NULL")
    return records.select(
        "response_id",
        "requested_at",
        *carry,
        (F.col("pos") + 1).cast("int").alias("record_no"),
        F.col("r.location").alias("location"),
        F.to_date(F.col("r.date")).alias("date"),
        F.col("r.timestamp").alias("ts_text"),
        parse_instant(F.col("r.timestamp")).alias("instant"),
        F.col("r.rt_lmp").alias("rt_lmp"),
    )


def price_records(responses: DataFrame, *carry: str) -> DataFrame:
    """One row per element of the lmp array of every status-200 body.

    Columns: response_id, requested_at, record_no (1-based), location, date,
    ts_text, instant, rt_lmp, plus any ``carry`` columns of the response row.
    Stored records, which were parsed before, are returned as they are.
    """
    if "record_no" in responses.columns:
        return responses
    return _typed_records(successful(responses).select("response_id", "requested_at", *carry, parsed_body()["lmp"].alias("lmp")), *carry)


def listed_locations(location_ids="location_ids"):
    """The comma list of requested locations, blanks trimmed."""
    return F.transform(F.split(F.col(location_ids), ","), lambda x: F.trim(x))


def latest_prices(responses: DataFrame) -> DataFrame:
    """One row per location and instant, with the response that it comes from.

    Repeats across overlapping requests, retries and shared hubs collapse to
    one; when copies disagree, the latest response (requested_at, then
    response_id) wins. The reduction is a partial aggregation, so a hot
    location is combined map-side before the shuffle.
    """
    best = price_records(responses).groupBy("location", "instant").agg(
        F.max(F.struct("requested_at", "response_id", "record_no", "date", "rt_lmp")).alias("w")
    )
    return best.select(
        "location",
        F.col("w.date").alias("date"),
        "instant",
        to_market_time("instant").alias("market_time"),
        F.col("w.rt_lmp").alias("rt_lmp"),
        F.col("w.requested_at").alias("requested_at"),
        F.col("w.response_id").alias("response_id"),
    )


def hourly_prices(responses: DataFrame) -> DataFrame:
    """One row per location and instant over all successful responses, the latest response winning."""
    return latest_prices(responses).drop("requested_at", "response_id")


def plant_price_records(responses: DataFrame, plants: DataFrame) -> DataFrame:
    """Records of the responses that list a plant's node, for that node and its hub.

    Every body is parsed once, where it is read; each plant that its response
    lists then picks its own records from the parsed ones. ``responses`` may
    also hold stored records with their response's location_ids.
    Columns: plant_id, role ('node' or 'hub'), response_id, requested_at,
    record_no, location, date, instant, rt_lmp.
    """
    recs = price_records(responses, "location_ids").withColumn("listed", F.explode(F.array_distinct(listed_locations()))).join(
        plants.select("plant_id", "node_location", "hub_location"),
        F.col("listed") == F.col("node_location"),
    )
    role = (
        F.when(F.col("location") == F.col("node_location"), F.lit("node"))
        .when(F.col("location") == F.col("hub_location"), F.lit("hub"))
    )
    return recs.withColumn("role", role).where(F.col("role").isNotNull()).select(
        "plant_id", "role", "response_id", "requested_at", "record_no", "location", "date", "instant", "rt_lmp")


def plant_hourly(responses: DataFrame, plants: DataFrame) -> DataFrame:
    """Node and hub price per plant and instant, paired on the instant.

    One shuffle: a single aggregation per (plant_id, instant) picks the
    latest-response record of each role. Columns: plant_id, instant, date,
    node_date, hub_date (each role's own date field, NULL without a record),
    node_lmp, hub_lmp.
    """
    recs = plant_price_records(responses, plants)
    rec = F.struct("requested_at", "response_id", "record_no", "date", "rt_lmp")
    agg = recs.groupBy("plant_id", "instant").agg(
        F.max(F.when(F.col("role") == "node", rec)).alias("node"),
        F.max(F.when(F.col("role") == "hub", rec)).alias("hub"),
    )
    return agg.select(
        "plant_id",
        "instant",
        F.coalesce(F.col("node.date"), F.col("hub.date")).alias("date"),
        F.col("node.date").alias("node_date"),
        F.col("hub.date").alias("hub_date"),
        F.col("node.rt_lmp").alias("node_lmp"),
        F.col("hub.rt_lmp").alias("hub_lmp"),
    )
