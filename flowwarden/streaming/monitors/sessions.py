"""Gap-based sessionization of the messages in each topic partition.

Spark's session windows would shuffle all of a topic partition's messages to one task. Instead, the
stream pre-aggregates them into time slots as wide as the session gap, so a slot never spans two
sessions. Adjacent slots are merged into sessions on read. A late message that bridges two sessions
only needs to update its own slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_micros, unix_seconds, when

from flowwarden.functions.times import MICROS_PER_SECOND, floor_to
from flowwarden.operators.ordering import RunningAggregate, with_running_aggregates
from flowwarden.streaming.live_tables import CompactingTable
from flowwarden.streaming.runner import CATCH_UP, Schedule

SESSION_GAP_SECONDS = 15

_PARTITION_KEYS = ("topic", "partition_no")
_SLOTS_SCHEMA = (
    "topic string, partition_no bigint, slot bigint, first_ts timestamp, last_ts timestamp,"
    " messages bigint, payload_bytes bigint, first_offset bigint, last_offset bigint"
)


def track(messages: DataFrame, folder: str, schedule: Schedule = CATCH_UP) -> None:
    """Aggregate messages by topic partition and arrival time slot. Late data is never dropped."""
    message_stats = messages.select(
        *_PARTITION_KEYS,
        floor_to(unix_seconds("broker_ts"), SESSION_GAP_SECONDS).alias("slot"),
        *(col("broker_ts").alias(name) for name in ("first_ts", "last_ts")),
        expr("1L AS messages"),
        expr("bigint(zeroifnull(length(payload))) AS payload_bytes"),
        *(col("offset_no").alias(name) for name in ("first_offset", "last_offset")),
    )
    _slots_table(folder).follow(message_stats, f"{folder}/checkpoint", schedule)


def view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time range, size and offset range of every session, including open sessions."""
    join_keys = [*_PARTITION_KEYS, "slot"]
    slots = _merge_partial_aggregates(_slots_table(folder).read(spark))
    previous_slots = slots.selectExpr(
        *_PARTITION_KEYS, f"slot + {SESSION_GAP_SECONDS} AS slot", "last_ts AS heard"
    )
    gap_micros = unix_micros("first_ts") - unix_micros("heard")
    is_same_session = gap_micros <= SESSION_GAP_SECONDS * MICROS_PER_SECOND
    new_session_start = when(is_same_session, None).otherwise(col("first_ts"))
    joined_slots = slots.join(previous_slots, join_keys, "left")
    sessionized_slots = with_running_aggregates(
        joined_slots,
        ["slot"],
        _PARTITION_KEYS,
        session_start=RunningAggregate("max", new_session_start),
    )
    sessions = _merge_partial_aggregates(sessionized_slots, by="session_start").drop(
        "first_ts"
    )
    return sessions.withColumnRenamed("last_ts", "session_end")


def _slots_table(folder: str) -> CompactingTable:
    return CompactingTable(f"{folder}/slots", _SLOTS_SCHEMA, _merge_partial_aggregates)


def _merge_partial_aggregates(parts: DataFrame, by: str = "slot") -> DataFrame:
    return parts.groupBy(*_PARTITION_KEYS, by).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("messages").alias("messages"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    )
