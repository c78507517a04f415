"""Test message decoding against Python's JSON parser on synthetic, often malformed payloads."""

import random

import pytest

from flowwarden.operators.messages import decode
from flowwarden.schema import MESSAGE_FIELDS, get_column_names, get_fields
from flowwarden.sources.tables import create_dataframe
from tests.brute_force import parse_payload
from tests.compare import assert_rows_equal

EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" \n{ } \t",
    b"null",
    b'[{"Label": "x"}]',
    b'{"Label": "x"} trailing',
    b'{"Label": "x"}{"Label": "y"}',
    b'{"Label": "x"},{"end":""}',
    b'{"Label": "x",}',
    b"{'Label': 'x'}",
    b'{"Label": "a}b", "Destination Port": 1}',
    b'{"Label": "bad \xff byte", "source_file": "\\u00e9\\ud83d\\ude00\\n"}',
    b'{"La\\u0062el": "escaped key", "label": "other case"}',
    b'{"Label": NaN, "source_file": true}',
    b'{"Label": 7, "source_file": [1,{"a":"b"}]}',
    b'{"Label": "NaN", "Flow Bytes/s": +INF}',
    b'{"Destination Port": "80", "Destination Port": 80}',
    b'{"Destination Port": 80, "Destination Port": "80"}',
    b'{"Destination Port": 080}',
    b'{"other": {"Label": "nested"}, "Idle Min": 3}',
    b'{"Label": "' + b'x\\"' * 20_000 + b'", "Idle Mean": NaN}',
]
JSON_VALUES = [
    *(
        "0",
        "-0",
        "-17",
        "1.0",
        "1e2",
        "2.5E-3",
        "1e999",
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
    ),
    *(
        "NaN",
        "Infinity",
        "-Infinity",
        '"NaN"',
        '"-Infinity"',
        '"+Infinity"',
        '"INF"',
        '"nan"',
    ),
    *(
        '"80"',
        '""',
        '"}"',
        "null",
        "true",
        "false",
        "[]",
        "[1,2]",
        "{}",
        '{"Idle Min":5}',
    ),
]
NUMERIC_KEYS = ["Destination Port", "Flow Bytes/s", "Idle Min", "_ingest_ts", "unknown"]


def random_payloads(count):
    rng = random.Random(0)
    for _ in range(count):
        members = [
            f'"{key}": {rng.choice(JSON_VALUES)}'
            for key in rng.choices(NUMERIC_KEYS, k=3)
        ]
        members.insert(rng.randrange(4), '"Label": "Flood"')
        text = "{" + ", ".join(members) + "}"
        if rng.random() < 0.3:
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ 0'])
                + text[pos + rng.randrange(2) :]
            )
        yield text.encode()


@pytest.mark.parametrize(
    "fields", [MESSAGE_FIELDS, get_fields("label", "ingest_ts")], ids=["all", "some"]
)
def test_decode_matches_reference_parser(spark, fields):
    payloads = list(enumerate([*EDGE_CASE_PAYLOADS, *random_payloads(1500)]))
    columns = get_column_names(fields)
    keys = {field.source_name for field in fields}
    expected = []
    for index, payload in payloads:
        values, mistyped_keys = parse_payload(payload)
        mistyped_keys = mistyped_keys and [key for key in mistyped_keys if key in keys]
        expected.append(
            (index, payload, *(values[name] for name in columns), mistyped_keys)
        )
    messages = create_dataframe(
        spark, payloads, "number int, payload binary"
    ).repartition(2)
    assert_rows_equal(decode(messages, fields), expected, 0)
