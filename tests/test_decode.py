"""Tests for payload decoding. The malformed payloads are synthetic."""

import json
import math

from measurelake.model import RAW_FIELDS
from measurelake.operators.decode import decode
from tests.rows import message, raw, records, table


def decode_non_null_fields(spark, payloads) -> list[dict]:
    """Decode each payload and return its non-null fields."""
    messages_df = table(
        spark, (message(n, p) for n, p in enumerate(payloads)), "topic_messages"
    )
    rows = records(
        decode(messages_df, ["msg_offset"]).orderBy("msg_offset").select(*RAW_FIELDS)
    )
    return [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]


def test_reading_round_trips_through_json(spark):
    raw_row = raw(" Łódź\t1 ", city='say "hi"\n', location_name="x" * 2_000_000)
    json_variants = [
        json.dumps(raw_row),
        json.dumps(raw_row, ensure_ascii=False, indent=2),
    ]
    assert decode_non_null_fields(spark, [text.encode() for text in json_variants]) == [
        raw_row,
        raw_row,
    ]


def test_malformed_or_non_object_payloads_decode_to_nulls(spark):
    invalid_payloads = [
        None,
        b"",
        b"null",
        b"7",
        b"hello",
        b'[{"value": 1}]',
        b'{"value": 1, "la',
        b"\xff\xfe{",
    ]
    invalid_payloads.append(b"{'station_id':'A','value':1}")
    assert decode_non_null_fields(spark, invalid_payloads) == [{}] * len(
        invalid_payloads
    )


def test_edge_case_fields_do_not_affect_other_fields(spark):
    cases = {
        b'{"value": "1.5", "unit": "ppb"}': {"unit": "ppb"},
        b'{"value": true, "lat": {"a": [1]}, "lon": 2}': {"lon": 2.0},
        b'{"Value": 1, "other": 2, "city": null}': {},
        b'{"value": 1, "value": 2}': {"value": 2.0},
        b'{"value": 1, "value": "2", "lat": 1, "lat": null, "lon": "x", "lon": 0}': {
            "lon": 0.0
        },
        b'{"value": "+INF", "lat": "-INF", "lon": "+Infinity", "unit": "u"}': {
            "unit": "u"
        },
        b'{"value": false, "lat": "inf", "lon": [1], "unit": "u"}': {"unit": "u"},
        b'{"value": {"a": 1, "a": 2}, "unit": "u"}': {"unit": "u"},
        b'{"value": 0.30000000000000004, "lat": 5e-324, "lon": 123456789012345678901234}': dict(
            value=0.1 + 0.2, lat=5e-324, lon=1.2345678901234569e23
        ),
        b'{"value": 1}{"value": 2}': {"value": 1.0},
        b'{"station_id": 17, "city": [1], "unit": false}': dict(
            station_id="17", city="[1]", unit="false"
        ),
        b'{"lat": Infinity, "lon": "-Infinity"}': {"lat": math.inf, "lon": -math.inf},
    }
    assert decode_non_null_fields(spark, cases) == list(cases.values())


def test_decodes_quoted_and_unquoted_nan(spark):
    rows = decode_non_null_fields(spark, [b'{"value": NaN}', b'{"value": "NaN"}'])
    assert [math.isnan(row["value"]) for row in rows] == [True, True]
