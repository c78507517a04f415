"""Small test tables covering edge cases. All flows, labels and malformed texts are synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flowwarden.schema import FEATURE_COLUMNS, FEATURES, FLOW_FIELDS, LABEL
from flowwarden.sources.topics import FLOW_TOPIC

# Shortly before midnight UTC, so that the rows cross both an hour and a date boundary.
START = datetime(2025, 3, 1, 23, 58, tzinfo=UTC)
ATTACKS = ("Flood", "Sweep", "Beacon")
# Only these features are predictive of the class.
SIGNAL_FEATURES = FEATURE_COLUMNS[2:26]
CONSTANT_FEATURE = "bwd_psh_flags"
CAPTURE_FIELDS = (*FEATURES, LABEL)

_LONG = pa.int64()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_ARROW_TYPES = {"bigint": _LONG, "double": _DOUBLE, "string": _TEXT}
_FLOW_COLUMN_TYPES = {
    field.column: _ARROW_TYPES[field.sql_type] for field in FLOW_FIELDS
}
SCHEMAS = {
    "capture_files": dict(
        file_id=_LONG, file_name=_TEXT, header_text=_TEXT, arrived_at=_TIME
    ),
    "capture_lines": dict(file_id=_LONG, line_no=_LONG, line_text=_TEXT),
    "unified_flows": dict(flow_id=_LONG, **_FLOW_COLUMN_TYPES),
    "flow_messages": dict(
        topic=_TEXT,
        partition_no=_LONG,
        offset_no=_LONG,
        broker_ts=_TIME,
        payload=pa.binary(),
    ),
    "flow_store": dict(record_id=_LONG, **_FLOW_COLUMN_TYPES, processing_ts=_TIME),
    "flow_scores": dict(
        record_id=_LONG,
        model_id=_LONG,
        binary_label=_DOUBLE,
        prediction=_DOUBLE,
        attack_probability=_DOUBLE,
        scored_at=_TIME,
    ),
    "forest_nodes": dict(
        tree_no=_LONG,
        node_no=_LONG,
        feature=_TEXT,
        threshold=_DOUBLE,
        benign_weight=_LONG,
        attack_weight=_LONG,
    ),
    "report_files": dict(run_id=_LONG, file_name=_TEXT, file_text=_TEXT),
}


def write_rows(path, table_name, rows):
    """Write dicts or tuples to a single Parquet file using the named table's schema."""
    columns = SCHEMAS[table_name]
    rows = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(columns)), path)
    return str(path)


def write_tables(folder, **tables):
    for table_name, rows in tables.items():
        write_rows(f"{folder}/{table_name}.parquet", table_name, rows)
    return str(folder)


def timestamp_after(seconds):
    return START + timedelta(seconds=seconds)


def make_flow(rng, label=None, **overrides):
    """Generate a flow whose signal features fall in a distinct range for each attack type."""
    if label is None:
        label = rng.choice(ATTACKS) if rng.random() < 0.3 else "BENIGN"
    flow = {
        feature.column: (
            rng.randrange(1000) if feature.sql_type == "bigint" else rng.random() * 999
        )
        for feature in FEATURES
    }
    if label != "BENIGN":
        shift = 50_000 * (ATTACKS.index(label) + 1 if label in ATTACKS else 1)
        flow |= {name: flow[name] + shift for name in SIGNAL_FEATURES}
    flow |= {
        "destination_port": rng.choice([443, 443, 80, rng.randrange(65_536)]),
        CONSTANT_FEATURE: 0,
        "fwd_header_length55": flow["fwd_header_length34"],
        "label": label,
        "source_file": rng.choice(["monday.csv", "tuesday.csv"]),
    }
    return flow | overrides


def edge_case_flows(rng):
    duplicate_flow = make_flow(rng, "Flood")
    return [
        duplicate_flow,
        duplicate_flow,
        make_flow(rng, "BENIGN", idle_min=None),
        make_flow(rng, "Sweep", idle_std=math.nan),
        make_flow(rng, "Sweep", destination_port=None),
        make_flow(rng, "BENIGN", idle_mean=math.inf, active_mean=-math.inf),
        make_flow(rng, "BENIGN", flow_duration=2**40, idle_max=-1, flow_bytes_s=0.0),
        make_flow(rng, "benign", source_file=""),
        make_flow(rng, "", source_file="a/b=c %41.csv"),
        make_flow(rng, 'Sondée 探测 😀 "x"\\}\n', source_file="007"),
        make_flow(rng, "long " * 2000),
    ]


def store_rows():
    rng = random.Random(1)
    flows = [make_flow(rng) for _ in range(600)] + edge_case_flows(rng)
    flows += [dict.fromkeys(_FLOW_COLUMN_TYPES), dict.fromkeys(_FLOW_COLUMN_TYPES)]
    flows += [
        make_flow(rng, "Flood", source_file=None),
        make_flow(rng, "Flood") | {"label": None},
    ]
    return [
        {
            "record_id": 37 * i - 100,
            **flow,
            "processing_ts": timestamp_after(i % 25 * 10.5),
        }
        for i, flow in enumerate(flows)
    ]


def unified_rows():
    """Return unified flow rows sorted by flow ID, with gaps of varying size between IDs."""
    rng = random.Random(2)
    flows = edge_case_flows(rng) + [make_flow(rng) for _ in range(110)]
    return [{"flow_id": i**3 - 5000, **flow} for i, flow in enumerate(flows)]


def make_payload(flow, row_index, ingest_ts, **overrides):
    values = {field.source_name: flow[field.column] for field in FLOW_FIELDS}
    values |= {"_ingest_ts": ingest_ts, "_dataset_row_index": row_index, **overrides}
    return json.dumps(values, ensure_ascii=row_index % 2 == 0).encode()


def message_rows():
    """Simulate a replay up to index 99 with missing, duplicate, altered and malformed messages."""
    rng = random.Random(3)
    flows = unified_rows()
    start_ts = START.timestamp()
    indexes = [i for i in range(100) if i not in (0, 40, 41, 42, 77)] + [20] * 30
    payloads = [make_payload(flows[i], i, start_ts + i * 1.7) for i in indexes]
    payloads += [
        make_payload(flows[30], 30, start_ts, Label="Altered"),
        make_payload(flows[31], -4, -1.0),
        make_payload(flows[32], 32, 1e10, extra=[1, {"a": None}], flag=True),
        make_payload(flows[33], 33, "soon", **{"Idle Min": 1.5, "Flow Duration": "80"}),
        make_payload(flows[34], 34, math.nan, Label=7),
        make_payload(flows[35], 35, start_ts)[:200],
        b'{"Label": "Flood", "Label": "Sweep", "label": "x", "Destination Port": null}',
        *(None, b"", b"[]", b"{}", b"7", b"not json", b"{} {}"),
    ]
    rows, elapsed_by_partition = [], [0.0, 0.0, 0.0]
    for i, payload in enumerate(payloads):
        elapsed_by_partition[i % 3] += rng.choice([0, 1.5, 3, 15, 15.000001, 40])
        rows.append(
            (
                FLOW_TOPIC,
                i % 3,
                i + 500 * (i % 3),
                timestamp_after(elapsed_by_partition[i % 3]),
                payload,
            )
        )
    rows.append((FLOW_TOPIC, 7, 0, START, payloads[0]))
    rows.append(("other", 0, 0, START, make_payload(flows[110], 110, start_ts)))
    return [dict(zip(SCHEMAS["flow_messages"], row, strict=True)) for row in rows]


def make_csv_header(fields=CAPTURE_FIELDS):
    return ",".join(field.source_name for field in fields)


def meter_header():
    """Return a CSV header in flow meter format: space-padded, with one duplicate column name."""
    return (
        make_csv_header().replace(",", ", ").replace("th34", "th").replace("th55", "th")
    )


def make_csv_line(flow, fields=CAPTURE_FIELDS):
    return ",".join(str(flow[field.column]) for field in fields)


def capture_texts():
    """Return the lines of each capture file, header first, keyed by file name."""
    rng = random.Random(4)
    reversed_fields = CAPTURE_FIELDS[::-1]

    def make_line(label="BENIGN", fields=CAPTURE_FIELDS, **overrides):
        return make_csv_line(make_flow(rng, label, **overrides), fields)

    duplicate_line = make_line()
    return {
        "monday.csv": [
            meter_header(),
            *(make_line(None) for _ in range(150)),
            *(
                duplicate_line,
                duplicate_line,
                "",
                "   ",
                meter_header(),
                "," * 78,
                make_line()[:60],
                make_line() + ",1",
            ),
            make_line(
                flow_bytes_s="Infinity", flow_packets_s="-Infinity", flow_duration="0.0"
            ),
            make_line(flow_bytes_s="NaN", flow_packets_s=""),
            make_line(flow_bytes_s="inf", flow_packets_s="1e999"),
            make_line(destination_port="http", idle_min="1d"),
            make_line(
                idle_max=" +12 ", idle_min="1.2E+3", active_max=2**40, idle_mean=".5"
            ),
            make_line(active_min="1.5", idle_std="NaN"),
            make_line(active_min="2.25", idle_min="12.0"),
            make_line(idle_max="1-2", idle_mean=".", idle_std="-"),
            make_line(idle_max="", idle_mean="5.", idle_std="-0"),
            make_line(idle_max="٣", idle_mean="1f", idle_std="0x1p3", active_std="Inf"),
            make_line(fwd_iat_max=10**20),
            make_line() + "," * 30_000,
            *(make_line(label) for label in ('"open', "\0", "a\\", "#")),
            *(
                make_line(label)
                for label in ("", " \t", "  Bot  x ", "benign", "BENIGN\xa0", "7")
            ),
            *(
                make_line(f"Web Attack {dash} Guess")
                for dash in ("\x96", "\ufffd", "-")
            ),
        ],
        "back wards+[1].csv": [
            make_csv_header(reversed_fields),
            *(make_line(None, reversed_fields) for _ in range(100)),
            make_line("Flood", reversed_fields, destination_port="?", idle_min="?"),
            "Flood,1,2",
        ],
        "tuesday.csv": [meter_header(), make_line("")],
        "header only.csv": [meter_header()],
        "wide.csv": [meter_header() + ",Extra", make_line()],
        "odd names.csv": ["a, a,a_2,B,b,,,\tLabel ", "1,2,3"],
        "empty.csv": [],
    }


def capture_rows():
    files = []
    lines = [(99, 1, "a line of no known file")]
    for file_id, (file_name, file_lines) in enumerate(capture_texts().items()):
        files.append(
            (
                file_id,
                file_name,
                file_lines[0] if file_lines else None,
                timestamp_after(3600 * (file_id % 3)),
            )
        )
        lines += [(file_id, 3 * i - 7, text) for i, text in enumerate(file_lines[1:])]
    return {"capture_files": files, "capture_lines": lines}


def write_captures(folder, lines_by_file):
    folder.mkdir(exist_ok=True)
    for file_name, lines in lines_by_file.items():
        (folder / file_name).write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode()
        )
    return str(folder)


def score_rows():
    rng, rows = random.Random(5), []
    for record in store_rows()[::2]:
        label = float(record["label"] != "BENIGN")
        for model_id in rng.sample([1, 2, 3], 2):
            probability = round(0.6 * rng.random() + 0.4 * label, 2)
            prediction = float(probability > 0.5 and model_id != 3)
            scored_at = timestamp_after(rng.randrange(9000))
            rows.append(
                (
                    record["record_id"],
                    model_id,
                    label,
                    prediction,
                    probability,
                    scored_at,
                )
            )
    rows += rows[:20]
    rows += [
        (11, 1, label, prediction, 0.5, timestamp_after(9999))
        for label in (0, 1)
        for prediction in (0, 1)
    ]
    return rows + [
        (11, 2, 1.0, 0.0, None, START),
        (11, 2, 1.0, 0.0, None, START),
        (12, 1, 1.0, 1.0, 1.0, START),
        (48, 1, None, 1.0, math.nan, START),
        (48, 2, 0.0, 2.0, 1.5, START),
        (48, 4, 0.0, None, 0.0, START),
        (48, 5, math.nan, 0.5, -0.1, START),
    ]


def forest_rows():
    return [
        (-1, 1, None, None, 1, 1),
        (3, 1, "destination_port", 80.0, 10, 10),
        (3, 2, None, None, 9, 1),
        (3, 3, "idle_mean", 500.0, 1, 9),
        (3, 6, None, None, 1, 1),
        (3, 7, None, None, 0, 8),
        (8, 1, SIGNAL_FEATURES[0], 25_000.0, 14, 6),
        (8, 2, None, None, 14, 0),
        (8, 3, None, None, 0, 6),
        (9, 1, "active_mean", 0.0, 4, 4),
        (9, 2, None, None, 1, 1),
        (9, 3, "active_max", 5.0, 3, 3),
    ]


def report_rows():
    return [
        (
            1,
            "metrics.csv",
            "metric,value\r\naccuracy,0.91235\r\nweighted_f1,0.91245\r\n",
        ),
        (2, "metrics.csv", "accuracy,0.5"),
        (
            3,
            "metrics.csv",
            "m,v\naccuracy,1\naccuracy, 9e-1 \n\nweighted_f1,NaN\nother,3\na,b,1",
        ),
        (1, "confusion_matrix.csv", ""),
        (
            3,
            "confusion_matrix.csv",
            "a,p,c\n0,0,5\n0,0,6\n1,0,2.0\n2,1,4\n+1,1,3000000000\n1,",
        ),
        (1, "feature_importance.csv", "f,i\nb,0.2\na,0.2\nc,0.1\nb,0.3\n"),
        (3, "feature_importance.csv", "f,i\nb,0.5\n b,0.25\n,0.1\nf,i\nc,Infinity\n"),
        (
            1,
            "scalability_results.csv",
            "d,r,t\n100%,40,2.675\n25%,10,0.3\n50%,10,0.125\n",
        ),
        (
            3,
            "scalability_results.csv",
            "d,r,t\n25%,5,267.46774593400005\n50%,x,1\n25%,9,8.1\n",
        ),
        (2, "notes.csv", "metric,value\naccuracy,1\n"),
    ]


def edge_case_tables():
    return {
        **capture_rows(),
        "unified_flows": unified_rows()[::-1],
        "flow_messages": message_rows()[::-1],
        "flow_store": store_rows(),
        "flow_scores": score_rows(),
        "forest_nodes": forest_rows()[::-1],
        "report_files": report_rows(),
    }
