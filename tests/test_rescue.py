"""Test recovery of rejected messages. The corrupted payloads here are synthetic."""

import json

from measurelake.model import CLEAN_FIELDS
from measurelake.operators.cleaning import clean_messages
from measurelake.plans.ingest.rescue import rescue_rejected_messages
from measurelake.sources.tables import load
from tests.rows import at, message, raw, make_reading, records, write_tables

TIMESTAMP_VARIANTS = [
    int(at(1).timestamp()),
    "2025-03-20T01:00:00z",
    " 2025-03-20T03:00+02:00",
]
RECOVERABLE_PAYLOADS = [
    raw(hour=1, value="1.0"),
    {name.upper(): value for name, value in raw(hour=1).items()},
    {**raw(hour=1, value=None), "Value": 1},
    json.dumps([raw(hour=1), raw(value=-1.0)]).encode(),
    *(raw(timestamp=timestamp) for timestamp in TIMESTAMP_VARIANTS),
]
UNRECOVERABLE_PAYLOADS = [
    None,
    b"\xff",
    b"[1, 2]",
    json.dumps(raw()).encode()[:-1],
    raw(value="1,500"),
    raw(value="-1"),
    raw(timestamp="03/04/2025 01:00"),
    raw(timestamp="9" * 18),
    raw(None),
]


def test_recovers_reading_from_each_recoverable_payload(spark, tmp_path):
    messages = [
        message(n, payload)
        for n, payload in enumerate(
            [*RECOVERABLE_PAYLOADS, *UNRECOVERABLE_PAYLOADS, raw()]
        )
    ]
    rescued = rescue_rejected_messages(
        spark, write_tables(tmp_path, topic_messages=messages)
    )
    assert rescued.columns == ["msg_offset", "position", "reason", *CLEAN_FIELDS]
    expected = {
        name: value
        for name, value in make_reading(hour=1).items()
        if name != "ingested_at"
    }
    actual = records(rescued.orderBy("msg_offset").select("msg_offset", *expected))
    assert actual == [
        dict(expected, msg_offset=n) for n in range(len(RECOVERABLE_PAYLOADS))
    ]


def test_rescue_excludes_clean_messages(spark, tables):
    rescued = rescue_rejected_messages(spark, tables)
    cleaned = clean_messages(load(spark, tables, "topic_messages"))
    assert not rescued.isEmpty()
    assert rescued.join(cleaned, "msg_offset", "left_semi").isEmpty()
