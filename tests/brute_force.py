"""Pure Python, row-by-row reference implementations of the library's logic."""

import json
import math
import re
from bisect import bisect_left, bisect_right

from flowwarden.schema import FEATURE_COLUMNS, MESSAGE_FIELDS, RATE_COLUMNS
from tests import tables

_NUMBER_PATTERN = re.compile(
    r" *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity) *", re.ASCII
)


def parse_payload(payload):
    """Return the values by column and the keys with type mismatches (None if malformed)."""
    values = dict.fromkeys(field.column for field in MESSAGE_FIELDS)
    try:
        parsed = json.loads((payload or b"").decode(errors="replace"))
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return values, None
    mistyped_keys = []
    for field in MESSAGE_FIELDS:
        if (raw_value := parsed.get(field.source_name)) is not None:
            values[field.column] = _cast_member(raw_value, field.sql_type)
            if values[field.column] is None:
                mistyped_keys.append(field.source_name)
    return values, mistyped_keys


def _cast_member(value, sql_type):
    if sql_type == "string":
        return (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
    if sql_type == "bigint":
        return value if type(value) is int and -(2**63) <= value < 2**63 else None
    if type(value) in (int, float) or value in ("NaN", "Infinity", "-Infinity"):
        return float(value)
    return None


def topic_flows():
    """Return the flow topic's edge-case messages, merged with their parsed payloads."""
    topic_rows = (
        row for row in tables.message_rows() if row["topic"] == tables.FLOW_TOPIC
    )
    return [row | parse_payload(row["payload"])[0] for row in topic_rows]


def cleaned_flows():
    """Yield labelled records from the edge-case captures in order, with features cast to double."""
    fields_by_header = {
        tables.meter_header(): tables.CAPTURE_FIELDS,
        tables.make_csv_header(tables.CAPTURE_FIELDS[::-1]): tables.CAPTURE_FIELDS[
            ::-1
        ],
    }
    for file_name, lines in sorted(tables.capture_texts().items()):
        if not lines or lines[0] not in fields_by_header:
            continue
        columns = [field.column for field in fields_by_header[lines[0]]]
        for line in lines:
            record = dict(zip(columns, line.split(","), strict=False))
            if line == lines[0] or not record.get("label"):
                continue
            flow = {
                column: _parse_number(record.get(column, ""))
                for column in FEATURE_COLUMNS
            }
            flow |= {rate: 0.0 for rate in RATE_COLUMNS if not is_finite(flow[rate])}
            label = " ".join(re.sub(r"[^\x00-\x7f]+", " - ", record["label"]).split())
            yield flow | {"label": label, "source_file": file_name}


def _parse_number(text):
    return float(text) if _NUMBER_PATTERN.fullmatch(text) else None


def is_finite(value):
    return value is not None and math.isfinite(value)


def filter_complete_flows(flows):
    """Return the flows that have no null or NaN features."""
    return [
        flow
        for flow in flows
        if not any(
            flow[name] is None or math.isnan(flow[name]) for name in FEATURE_COLUMNS
        )
    ]


def rank_error(values, estimate, quantile):
    """Return the absolute rank error of a quantile estimate, which must be one of ``values``."""
    sorted_values = sorted(values)
    target_rank = quantile * len(values)
    min_rank = bisect_left(sorted_values, estimate - 1e-5) + 1
    max_rank = bisect_right(sorted_values, estimate + 1e-5)
    assert min_rank <= max_rank, f"{estimate} is none of the values"
    return max(min_rank - target_rank, target_rank - max_rank, 0)
