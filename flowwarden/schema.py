"""The flow schema: 78 features, their spelling in captures and messages, and the metadata."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql.types import IntegralType, NumericType, StructType


@dataclass(frozen=True)
class Field:
    """One value of a flow: ``source_name`` in headers and messages, ``column`` in tables."""

    source_name: str
    sql_type: str
    column: str

    @classmethod
    def named(cls, source_name: str, sql_type: str) -> Field:
        return cls(source_name, sql_type, column_name(source_name))


def column_name(source_name: str) -> str:
    """The table column for a source name: ``Flow Bytes/s`` is ``flow_bytes_s``."""
    return source_name.lower().replace(" ", "_").replace("/", "_").lstrip("_")


# The flow meter's measurements, in the order of feature vectors. The meter writes
# "Fwd Header Length" twice, so each copy carries its position in the header.
FEATURES = (
    Field.named("Destination Port", "bigint"),
    Field.named("Flow Duration", "bigint"),
    Field.named("Total Fwd Packets", "bigint"),
    Field.named("Total Backward Packets", "bigint"),
    Field.named("Total Length of Fwd Packets", "bigint"),
    Field.named("Total Length of Bwd Packets", "bigint"),
    Field.named("Fwd Packet Length Max", "bigint"),
    Field.named("Fwd Packet Length Min", "bigint"),
    Field.named("Fwd Packet Length Mean", "double"),
    Field.named("Fwd Packet Length Std", "double"),
    Field.named("Bwd Packet Length Max", "bigint"),
    Field.named("Bwd Packet Length Min", "bigint"),
    Field.named("Bwd Packet Length Mean", "double"),
    Field.named("Bwd Packet Length Std", "double"),
    Field.named("Flow Bytes/s", "double"),
    Field.named("Flow Packets/s", "double"),
    Field.named("Flow IAT Mean", "double"),
    Field.named("Flow IAT Std", "double"),
    Field.named("Flow IAT Max", "bigint"),
    Field.named("Flow IAT Min", "bigint"),
    Field.named("Fwd IAT Total", "bigint"),
    Field.named("Fwd IAT Mean", "double"),
    Field.named("Fwd IAT Std", "double"),
    Field.named("Fwd IAT Max", "bigint"),
    Field.named("Fwd IAT Min", "bigint"),
    Field.named("Bwd IAT Total", "bigint"),
    Field.named("Bwd IAT Mean", "double"),
    Field.named("Bwd IAT Std", "double"),
    Field.named("Bwd IAT Max", "bigint"),
    Field.named("Bwd IAT Min", "bigint"),
    Field.named("Fwd PSH Flags", "bigint"),
    Field.named("Bwd PSH Flags", "bigint"),
    Field.named("Fwd URG Flags", "bigint"),
    Field.named("Bwd URG Flags", "bigint"),
    Field.named("Fwd Header Length34", "bigint"),
    Field.named("Bwd Header Length", "bigint"),
    Field.named("Fwd Packets/s", "double"),
    Field.named("Bwd Packets/s", "double"),
    Field.named("Min Packet Length", "bigint"),
    Field.named("Max Packet Length", "bigint"),
    Field.named("Packet Length Mean", "double"),
    Field.named("Packet Length Std", "double"),
    Field.named("Packet Length Variance", "double"),
    Field.named("FIN Flag Count", "bigint"),
    Field.named("SYN Flag Count", "bigint"),
    Field.named("RST Flag Count", "bigint"),
    Field.named("PSH Flag Count", "bigint"),
    Field.named("ACK Flag Count", "bigint"),
    Field.named("URG Flag Count", "bigint"),
    Field.named("CWE Flag Count", "bigint"),
    Field.named("ECE Flag Count", "bigint"),
    Field.named("Down/Up Ratio", "bigint"),
    Field.named("Average Packet Size", "double"),
    Field.named("Avg Fwd Segment Size", "double"),
    Field.named("Avg Bwd Segment Size", "double"),
    Field.named("Fwd Header Length55", "bigint"),
    Field.named("Fwd Avg Bytes/Bulk", "bigint"),
    Field.named("Fwd Avg Packets/Bulk", "bigint"),
    Field.named("Fwd Avg Bulk Rate", "bigint"),
    Field.named("Bwd Avg Bytes/Bulk", "bigint"),
    Field.named("Bwd Avg Packets/Bulk", "bigint"),
    Field.named("Bwd Avg Bulk Rate", "bigint"),
    Field.named("Subflow Fwd Packets", "bigint"),
    Field.named("Subflow Fwd Bytes", "bigint"),
    Field.named("Subflow Bwd Packets", "bigint"),
    Field.named("Subflow Bwd Bytes", "bigint"),
    Field.named("Init_Win_bytes_forward", "bigint"),
    Field.named("Init_Win_bytes_backward", "bigint"),
    Field.named("act_data_pkt_fwd", "bigint"),
    Field.named("min_seg_size_forward", "bigint"),
    Field.named("Active Mean", "double"),
    Field.named("Active Std", "double"),
    Field.named("Active Max", "bigint"),
    Field.named("Active Min", "bigint"),
    Field.named("Idle Mean", "double"),
    Field.named("Idle Std", "double"),
    Field.named("Idle Max", "bigint"),
    Field.named("Idle Min", "bigint"),
)
FEATURE_COLUMNS = tuple(feature.column for feature in FEATURES)

# The two rates that the meter divides by a duration which may be zero.
RATE_COLUMNS = ("flow_bytes_s", "flow_packets_s")

LABEL = Field.named("Label", "string")
SOURCE_FILE = Field.named("source_file", "string")
INGEST_TS = Field.named("_ingest_ts", "double")
ROW_INDEX = Field.named("_dataset_row_index", "bigint")

FLOW_FIELDS = (*FEATURES, LABEL, SOURCE_FILE)
REPLAY_FIELDS = (INGEST_TS, ROW_INDEX)
MESSAGE_FIELDS = (*FLOW_FIELDS, *REPLAY_FIELDS)

# Columns that describe a flow's origin or class and must never reach a model.
METADATA_COLUMNS = (
    "record_id",
    "flow_id",
    "label",
    "binary_label",
    "source_file",
    "processing_ts",
    "ingest_ts",
    "dataset_row_index",
    "batch_id",
    "stored_day",
    "file_key",
)

BENIGN = "BENIGN"
BINARY_CLASSES = (BENIGN, "ATTACK")

_FIELDS_BY_COLUMN = {field.column: field for field in MESSAGE_FIELDS}


def get_fields(*columns: str) -> tuple[Field, ...]:
    """The declared fields behind the given table columns."""
    return tuple(_FIELDS_BY_COLUMN[column] for column in columns)


def feature_named(source_name: str) -> Field:
    """The declared feature of that name, or else a new one that holds any number."""
    declared = (feature for feature in FEATURES if feature.source_name == source_name)
    return next(declared, Field.named(source_name, "double"))


def get_column_names(fields: Iterable[Field]) -> list[str]:
    return [field.column for field in fields]


def source_name(column: str) -> str:
    """The source name of a declared column; any other column is its own source name."""
    return (
        _FIELDS_BY_COLUMN[column].source_name if column in _FIELDS_BY_COLUMN else column
    )


def quoted(name: str) -> str:
    """A name as an identifier in SQL text."""
    return "`" + name.replace("`", "``") + "`"


def get_feature_columns(
    schema: StructType, metadata: Collection[str] = METADATA_COLUMNS
) -> list[str]:
    """The columns of a table that are not metadata, in table order."""
    return [name for name in schema.names if name not in metadata]


def validate_numeric_features(schema: StructType, features: Iterable[str]) -> None:
    """Refuse features that the table lacks or does not hold as numbers."""
    numeric = {
        field.name for field in schema if isinstance(field.dataType, NumericType)
    }
    unusable = [name for name in features if name not in numeric]
    if unusable:
        raise TypeError(f"Features must be numeric columns: {', '.join(unusable)}")


def infer_flow_fields(schema: StructType) -> tuple[Field, ...]:
    """The fields of a stored flow table, so that a stream can be typed after its example."""
    features = get_feature_columns(schema)
    validate_numeric_features(schema, features)
    whole = {field.name for field in schema if isinstance(field.dataType, IntegralType)}
    typed = [
        Field(source_name(name), "bigint" if name in whole else "double", name)
        for name in features
    ]
    return (*typed, LABEL, SOURCE_FILE)
