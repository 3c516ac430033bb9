"""Price API backfill: planned requests run on executors with retries; every attempt is landed.

The caller passes the function that performs one HTTP request, so
endpoints and credentials stay outside the library. Requests are spread
over a bounded number of partitions (the number of concurrent callers, to
respect the API's rate limit). Each attempt gets a response_id derived from
the run, the request and the attempt number: a retried task reproduces the
same ids, so landing keyed by response_id stores each attempt once, while a
later run of the same request gets new ones.
"""

from __future__ import annotations

import datetime as dt
import sys
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from gridledger.sources.tables import SCHEMAS

# Requests run in Python workers; ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_SCHEMA = SCHEMAS["price_responses"]
# fetch(start_date, end_date, location_ids) -> (status_code, body text)
Fetch = Callable[[str, str, str], tuple[int, str]]


def request_chunks(plan: DataFrame, days_per_request: int) -> DataFrame:
    """Split each planned (start_date, end_date, location_ids) request into chunks of at most N days.

    The range is inclusive at both ends, like the API's; chunk edges do not
    overlap, and repeated records across plans are removed when parsed.
    """
    days = F.sequence(F.col("start_date"), F.col("end_date"), F.expr(f"INTERVAL {days_per_request} DAYS"))
    chunks = plan.select("location_ids", "end_date", F.explode(days).alias("chunk_start"))
    chunk_end = F.least(F.date_add("chunk_start", days_per_request - 1), F.col("end_date"))
    return chunks.select(
        F.date_format("chunk_start", "yyyy-MM-dd").alias("start_date"),
        F.date_format(chunk_end, "yyyy-MM-dd").alias("end_date"),
        "location_ids",
    ).distinct()


def _response_id(run: str, start: str, end: str, locations: str, attempt: int) -> int:
    return xxhash.xxh64_intdigest(f"{run}|{start}|{end}|{locations}|{attempt}") & 0x7FFFFFFFFFFFFFFF


def fetch_responses(requests: DataFrame, fetch: Fetch, max_attempts: int = 3, callers: int = 4) -> DataFrame:
    """Run every request, retrying non-200 answers up to ``max_attempts``; one row per attempt.

    ``requests`` has start_date, end_date (yyyy-MM-dd text) and
    location_ids. Output rows follow the price_responses schema.
    """

    run_id = uuid.uuid4().hex

    def now() -> dt.datetime:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, end, locations in zip(batch["start_date"], batch["end_date"], batch["location_ids"]):
                out = []
                for attempt in range(1, max_attempts + 1):
                    status, body = fetch(start, end, locations)
                    out.append((_response_id(run_id, start, end, locations, attempt), now(), start, end,
                                locations, int(status), body if body is not None else ""))
                    if status == 200:
                        break
                yield pd.DataFrame(out, columns=[f.name for f in RESPONSE_SCHEMA.fields])

    spread = requests.select("start_date", "end_date", "location_ids").repartition(callers)
    return spread.mapInPandas(run, RESPONSE_SCHEMA)


# Calls the API once for each row of (start_date, end_date, location_ids, attempt): the rows that got a reply, with
# status_code and body added.
Caller = Callable[[DataFrame], DataFrame]
REQUEST = ["start_date", "end_date", "location_ids"]


def live_calls(fetch: Fetch, callers: int = 4) -> Caller:
    """Calls that ``fetch`` makes on executors, at most ``callers`` at a time."""
    @pandas_udf("status_code int, body string")
    def reply(start: pd.Series, end: pd.Series, locations: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([fetch(*request) for request in zip(start, end, locations)], columns=["status_code", "body"])

    reply = reply.asNondeterministic()
    text = [F.col(c).cast("string") for c in REQUEST]
    return lambda requests: requests.repartition(callers).withColumn("reply", reply(*text)).select(*requests.columns, "reply.*")


def recorded_calls(exchanges: DataFrame) -> Caller:
    """Calls answered from recorded exchanges: a request's n-th call gets the n-th of its exchanges, if there is one."""
    order = Window.partitionBy(*REQUEST).orderBy("exchange_id")
    numbered = exchanges.withColumn("attempt", F.row_number().over(order))

    def answered(requests: DataFrame) -> DataFrame:
        asked = [F.col(f"r.{c}").cast("string") == F.col(f"x.{c}") for c in REQUEST]
        same = asked[0] & asked[1] & asked[2] & (F.col("r.attempt") == F.col("x.attempt"))
        return requests.alias("r").join(numbered.alias("x"), same).select("r.*", "x.exchange_id", "x.status_code", "x.body")

    return answered
