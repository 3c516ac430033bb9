"""The settlement mail folder as a table: latest statement per folder and every workbook attachment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORKBOOK_SUFFIX = ".xlsx"
REVISION_MARKER = "_rev"


def latest_attachment(mail: DataFrame) -> DataFrame:
    """Per folder, the first attachment of the latest message (received_at, then message_id).

    Replies count; when the latest message has no attachment both attachment
    columns are NULL rather than falling back to an older message. The
    latest message of each folder is found without touching attachment
    bytes (one small row per folder); only then are the chosen messages'
    first attachments read.
    """
    latest = mail.groupBy("folder").agg(F.max(F.struct("received_at", "message_id")).alias("m")).select(
        "folder", F.col("m.received_at").alias("received_at"), F.col("m.message_id").alias("message_id"))
    chosen = mail.join(latest, ["folder", "received_at", "message_id"])
    first = chosen.select(
        "folder", "message_id", "received_at",
        F.try_element_at("attachments", F.lit(1)).alias("a"),
    )
    # Repeated copies of a message are identical; keep one per folder.
    return first.dropDuplicates(["folder"]).select(
        "folder", "message_id", "received_at",
        F.col("a.name").alias("attachment_name"), F.col("a.content").alias("attachment_content"),
    )


def _workbook_elements(mail: DataFrame, with_content: bool) -> DataFrame:
    a = mail.select("folder", "message_id", "received_at", F.posexplode("attachments").alias("pos", "att"))
    a = a.where(F.lower(F.col("att.name")).endswith(WORKBOOK_SUFFIX))
    payload = F.col("att.content").alias("content") if with_content else F.length("att.content").alias("bytes")
    out = a.select(
        "folder", "message_id", "received_at", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("att.name").alias("name"), payload,
    )
    return out.dropDuplicates(["message_id", "position"])


def workbook_attachments(mail: DataFrame) -> DataFrame:
    """Every .xlsx attachment of every message with its 1-based place; repeated messages count once.

    Columns: folder, message_id, received_at, position, name, content.
    """
    return _workbook_elements(mail, with_content=True)


def statement_attachments(mail: DataFrame) -> DataFrame:
    """Every workbook attachment of every message, with its place, size and revision flag.

    The size is taken before repeated messages are removed, so attachment
    bytes never cross the shuffle.
    """
    a = _workbook_elements(mail, with_content=False)
    return a.select("folder", "message_id", "received_at", "position", "name", "bytes",
                    F.col("name").contains(REVISION_MARKER).alias("revised"))


def save_attachments(attachments: DataFrame, path: str) -> None:
    """Store attachments under unique names (message id and attachment name) for the settlement job."""
    named = attachments.withColumn(
        "unique_name", F.concat(F.col("message_id").cast("string"), F.lit("_"), F.col("attachment_name"))
    ).where(F.col("attachment_name").isNotNull())
    named.write.mode("overwrite").parquet(path)
