"""Price bodies and mail attachments on small invented rows."""

import datetime as dt

import pytest

from gridledger.sources import mail
from gridledger.sources.prices import price_records
from gridledger.sources.tables import SCHEMAS

T0 = dt.datetime(2023, 4, 2, 6, 0)


def _responses(spark, rows):
    return spark.createDataFrame(
        [(rid, T0, "2023-03-01", "2023-04-01", "NODE_A,HUB_X", status, body) for rid, status, body in rows],
        SCHEMAS["price_responses"])


def test_failed_responses_are_skipped_and_empty_arrays_give_no_rows(spark):
    df = _responses(spark, [
        (1, 503, "<html>Service Unavailable</html>"),
        (2, 200, '{"lmp": [], "count": 0}'),
        (3, 200, '{"lmp": [{"location": "NODE_A", "date": "2023-03-01", '
                 '"timestamp": "2023-03-01T01:00:00.000-06:00", "rt_lmp": null}], "count": 1}'),
    ])
    rows = price_records(df).collect()
    assert [(r.response_id, r.record_no, r.location, r.rt_lmp) for r in rows] == [(3, 1, "NODE_A", None)]
    assert rows[0].instant == dt.datetime(2023, 3, 1, 7, 0)


def test_successful_body_that_is_not_json_fails(spark):
    df = _responses(spark, [(1, 200, "<html>oops</html>")])
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        price_records(df).collect()


def test_latest_message_without_attachment_gives_nulls(spark):
    # Invented mail folder: the statement, then a later reply without attachments.
    rows = [
        ("Inbox/Settlements/P1", 10, dt.datetime(2023, 4, 2, 7), "Statement", [("s_P1_202303.xlsx", b"PK..")]),
        ("Inbox/Settlements/P1", 11, dt.datetime(2023, 4, 3, 9), "RE: question", []),
        ("Inbox/Settlements/P2", 12, dt.datetime(2023, 4, 2, 7), "Statement",
         [("image001.png", b"\x89PNG"), ("s_P2_202303_rev1.XLSX", b"PK!!")]),
        ("Inbox/Settlements/P2", 12, dt.datetime(2023, 4, 2, 7), "Statement",
         [("image001.png", b"\x89PNG"), ("s_P2_202303_rev1.XLSX", b"PK!!")]),
    ]
    m = spark.createDataFrame(rows, SCHEMAS["mail_messages"])
    latest = {r.folder: (r.message_id, r.attachment_name) for r in mail.latest_attachment(m).collect()}
    assert latest == {"Inbox/Settlements/P1": (11, None), "Inbox/Settlements/P2": (12, "image001.png")}
    books = [(r.message_id, r.position, r.name, r.bytes, r.revised) for r in mail.statement_attachments(m).collect()]
    assert sorted(books) == [(10, 1, "s_P1_202303.xlsx", 4, False), (12, 2, "s_P2_202303_rev1.XLSX", 4, True)]
