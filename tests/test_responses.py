"""Tests that a response is accepted only if its entire body is valid JSON. Bodies are synthetic and deliberately corrupted."""

from datetime import datetime

from peakledger.operators import audits, grid, telemetry
from tests.support import collect_by_key, raw, values

# Trailing text that turns a valid body into malformed JSON.
MALFORMED_SUFFIXES = [
    ',"found":1',
    ',"whole":true}<html>',
    ',"request":{}',
    ",{}",
    "]}",
    ',{"_mark":"0"}]}',
    '],"other":[1',
    '],"body":[{},{"devices":[{"device_id":"B"}],"response":{"data":[{"period":"2025-01-02"}]}}',
    " null",
    "}",
]


def responses(spark, source, bodies):
    return raw(
        spark, source, [dict(response_id=i, body=body) for i, body in enumerate(bodies)]
    )


def test_device_response_with_trailing_text_is_malformed(spark):
    valid_bodies = [
        '{"devices":[{"device_id":"A"}]}',
        ' {"devices":[{"device_id":"S","battery_level":"low"}]}\n',
    ]
    payloads = responses(
        spark,
        "device_payloads",
        valid_bodies
        + [body + suffix for body in valid_bodies for suffix in MALFORMED_SUFFIXES],
    )
    assert sorted(values(telemetry.clean_telemetry(payloads), "device_id")) == [
        "A",
        "S",
    ]
    audit = audits.audit_devices(telemetry.parse_responses(payloads))
    assert collect_by_key(audit, "metric", "n")["unreadable_responses"] == 2 * len(
        MALFORMED_SUFFIXES
    )


def test_grid_response_with_trailing_text_yields_no_rows(spark):
    valid_body = '{"response":{"data":[{"period":"2025-01-01","value":7}]}}'
    payloads = responses(
        spark,
        "grid_payloads",
        [valid_body, *(valid_body + suffix for suffix in MALFORMED_SUFFIXES)],
    )
    assert values(
        grid.unpack_grid_responses(payloads), "response_id", "demand_mwh"
    ) == [(0, 7.0)]


def test_duplicate_json_keys_are_valid_with_or_without_type_mismatch(spark):
    bodies = [
        '{"found":1,"found":1,"devices":[{"device_id":"C","battery_level":"low"},{"device_id":"C2"}]}',
        '{"devices":[{"device_id":"D","battery_level":1,"battery_level":2}],"_mark":[]}',
        '{"devices":[{"device_id":"E","battery_level":1,"battery_level":2,"location":5}]}',
    ]
    cleaned = telemetry.clean_telemetry(responses(spark, "device_payloads", bodies))
    assert collect_by_key(cleaned, "device_id", "battery_level") == {
        "C": None,
        "C2": None,
        "D": 2,
        "E": 2,
    }


def test_integer_fields_accept_integral_floats(spark):
    body = """{"devices":[
        {"device_id":"A","last_seen_timestamp":1700000000.0,"battery_level":80.0,
         "runtime_history":[{"runtime_minutes":1.2e2}]},
        {"device_id":"B","last_seen_timestamp":1e400,"battery_level":80.5,"runtime_history":[{"runtime_minutes":1e30}]}
    ]}"""
    cleaned = telemetry.clean_telemetry(responses(spark, "device_payloads", [body]))
    assert collect_by_key(
        cleaned, "device_id", "last_seen_timestamp", "battery_level", "runtime_minutes"
    ) == {
        "A": (datetime(2023, 11, 14, 22, 13, 20), 80, 120),
        "B": (None, None, None),
    }
