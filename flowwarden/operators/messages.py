"""Serialize flows to JSON messages and deserialize them, in both batch and streaming jobs."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    arrays_zip,
    btrim,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    make_valid_utf8,
    map_entries,
    map_keys,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    transform_values,
    when,
)

from flowwarden.functions import json_members
from flowwarden.functions.binding import evaluate_once
from flowwarden.functions.rows import string_array
from flowwarden.functions.times import epoch_seconds, wall_clock
from flowwarden.schema import (
    MESSAGE_FIELDS,
    REPLAY_FIELDS,
    Field,
    infer_flow_fields,
    quoted,
)

_CORRUPT_RECORD_COLUMN = "_parse_fault"
_STRICT_JSON_OPTIONS = {
    **json_members.STRICT_JSON_OPTIONS,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_NON_FINITE_JSON_OPTIONS = {**_STRICT_JSON_OPTIONS, "allowNonNumericNumbers": "true"}


def encode(indexed_flows: DataFrame, sent_at: Column | None = None) -> DataFrame:
    """Serialize each indexed flow to a JSON ``payload``, timestamped by the task that sends it."""
    fields = (*infer_flow_fields(indexed_flows.schema), *REPLAY_FIELDS)
    field_exprs = ", ".join(
        f"{quoted(f.column)} AS {quoted(f.source_name)}" for f in fields
    )
    sent_at = epoch_seconds(wall_clock()) if sent_at is None else sent_at
    return indexed_flows.withColumn("ingest_ts", sent_at).selectExpr(
        "dataset_row_index", "flow_id", f"to_json(struct({field_exprs})) AS payload"
    )


def payload_text() -> Column:
    """Return the payload as a string, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(col("payload").cast("string"))


def decode(messages: DataFrame, fields: Sequence[Field] = MESSAGE_FIELDS) -> DataFrame:
    """Parse each payload, adding a typed column per field and ``mistyped_keys`` in field order.

    A missing or mistyped key yields null for that field only. If a payload is not exactly one JSON
    object, all its fields and its ``mistyped_keys`` are null.

    Flat, well-typed payloads in standard JSON take a fast path and are parsed once. All others are
    validated member by member, corrected and parsed again.
    """
    field_ddl = [f"{quoted(field.source_name)} {field.sql_type}" for field in fields]
    schema = ", ".join([*field_ddl, f"{_CORRUPT_RECORD_COLUMN} string"])
    text = col("_text")
    strict_result = col("_strict")
    is_fast_path = col("_plain")
    audit = col("_audit")
    # If the first closing brace ends the text, the object has no trailing content.
    after_first_brace = btrim(get(split(text, r"\}", 2), 1), lit(" \t\r\n"))
    fast_path_condition = strict_result[
        _CORRUPT_RECORD_COLUMN
    ].isNull() & after_first_brace.eqNullSafe("")

    parsed = (
        messages.withColumn("_text", col("payload").cast("string"))
        .withColumn("_strict", from_json(text, schema, _STRICT_JSON_OPTIONS))
        .withColumn("_plain", fast_path_condition)
        .withColumn(
            "_members", when(~is_fast_path, json_members.parse_json_members(text))
        )
        .withColumn("_audit", _audit_field_types(col("_members"), fields))
    )
    values = when(is_fast_path, strict_result).otherwise(
        from_json(_apply_corrections(text, audit), schema, _NON_FINITE_JSON_OPTIONS)
    )
    mistyped = when(is_fast_path, array()).otherwise(
        F.filter(audit, lambda f: f["mistyped"])["key"]
    )
    decoded = evaluate_once(
        struct(values.alias("fields"), mistyped.alias("mistyped_keys"))
    )
    return parsed.select(*messages.columns, decoded.alias("_decoded")).selectExpr(
        *messages.columns,
        *(
            f"_decoded.fields.{quoted(f.source_name)} AS {quoted(f.column)}"
            for f in fields
        ),
        "_decoded.mistyped_keys",
    )


def _audit_field_types(members: Column, fields: Sequence[Field]) -> Column:
    """Return each field's ``key``, a ``mistyped`` flag and a ``correction`` if one is needed.

    Corrections are JSON members to append, since the last value of a duplicate key takes effect.
    They replace mistyped values with null and quote a bare NaN or infinity in string fields.
    """
    expected_fields = arrays_zip(
        string_array([field.source_name for field in fields]).alias("key"),
        string_array([field.sql_type for field in fields]).alias("type"),
        string_array([f",{json.dumps(field.source_name)}:" for field in fields]).alias(
            "opening"
        ),
    )

    def audit_field(field: Column) -> Column:
        token = members[field["key"]]
        is_mistyped = json_members.is_mistyped(token, field["type"])
        quoted_literal = concat(
            lit('"'), json_members.non_finite_literal(token), lit('"')
        )
        replacement = when(is_mistyped, "null").when(
            field["type"] == "string", quoted_literal
        )
        return struct(
            field["key"].alias("key"),
            is_mistyped.alias("mistyped"),
            concat(field["opening"], replacement).alias("correction"),
        )

    return when(members.isNotNull(), transform(expected_fields, audit_field))


def _apply_corrections(text: Column, audit: Column) -> Column:
    unclosed_json = regexp_replace(text, r"\}\s*+\z", "")
    return concat(unclosed_json, array_join(audit["correction"], ""), lit("}"))


def quarantine_reason() -> Column:
    """Return the reason to quarantine a decoded message, or null if it is valid."""
    return (
        when(col("payload").isNull(), "null_payload")
        .when(col("mistyped_keys").isNull(), "unreadable")
        .when(size("mistyped_keys") > 0, "mistyped")
    )


def detect_schema_drift(
    messages: DataFrame, fields: Sequence[Field] = MESSAGE_FIELDS
) -> DataFrame:
    """Count parseable messages by JSON key and value type, including missing declared keys."""
    declared_keys = string_array([field.source_name for field in fields])
    # Masking the values leaves few distinct message shapes, and each is parsed only once.
    shapes = messages.groupBy(
        json_members.mask_simple_values(payload_text()).alias("shape")
    ).count()
    value_kinds = transform_values(
        json_members.parse_json_members(col("shape")),
        lambda _, token: json_members.value_kind(token),
    )
    missing = transform(
        array_except(declared_keys, map_keys("kinds")),
        lambda key: struct(key.alias("key"), lit("missing").alias("value")),
    )
    keys = inline(concat(map_entries("kinds"), missing)).alias("json_key", "value_kind")
    return (
        shapes.select(evaluate_once(value_kinds).alias("kinds"), "count")
        .select(keys, "count")
        .groupBy("json_key", "value_kind")
        .agg(
            array_contains(declared_keys, col("json_key")).alias("declared"),
            F.sum("count").alias("messages"),
        )
    )
