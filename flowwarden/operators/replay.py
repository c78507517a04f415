"""Order a flow table for replay and split it into chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from flowwarden.functions.labels import is_attack
from flowwarden.operators.lookups import broadcast_if_small
from flowwarden.operators.messages import decode
from flowwarden.operators.ordering import with_row_index
from flowwarden.schema import ROW_INDEX
from flowwarden.sources.storage import materialize

DEFAULT_NUM_CHUNKS = 3


def index_flows(
    flows: DataFrame,
    skip: int = 0,
    limit: int | None = None,
    position_index: DataFrame | None = None,
) -> DataFrame:
    """Return a slice of the flows, each with its ``dataset_row_index`` in the full table."""
    return with_row_index(
        flows, "flow_id", "dataset_row_index", skip, limit, position_index
    )


def get_slice_end(num_rows: int, skip: int, limit: int | None) -> int:
    """Return the exclusive end index of a slice, which is the ``skip`` of the next slice."""
    return max(num_rows if limit is None else min(num_rows, skip + limit), skip)


def compute_chunk_size(num_rows: int, num_chunks: int = DEFAULT_NUM_CHUNKS) -> int:
    """Return the smallest chunk size that covers all rows in ``num_chunks`` chunks."""
    return max(1, -(-num_rows // num_chunks))


def build_chunk_plan(
    flows: DataFrame, num_chunks: int = DEFAULT_NUM_CHUNKS
) -> DataFrame:
    """Plan one replay run per chunk, so that every flow is sent exactly once."""
    chunk_size = compute_chunk_size(flows.count(), num_chunks)
    return (
        index_flows(flows.select("flow_id", is_attack().alias("attack")))
        .groupBy(expr(f"int(dataset_row_index DIV {chunk_size}) + 1 AS chunk_no"))
        .agg(
            F.min("dataset_row_index").alias("skip_rows"),
            count("*").alias("sent_rows"),
            F.max("dataset_row_index").alias("last_index"),
            (F.max("dataset_row_index") + 1).alias("next_skip"),
            F.min("flow_id").alias("first_flow_id"),
            F.max("flow_id").alias("last_flow_id"),
            count_if("attack").alias("attack_flows"),
        )
    )


def find_undelivered_flows(flows: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the indexed flows whose row index does not appear in any message.

    Only IDs are indexed and compared. Full rows are not shuffled as long as few flows are missing.
    """
    delivered = decode(messages, [ROW_INDEX]).select("dataset_row_index").distinct()
    missing = index_flows(flows.select("flow_id")).join(
        delivered, "dataset_row_index", "left_anti"
    )
    return flows.join(broadcast_if_small(materialize(missing)), "flow_id")


def next_skip(messages: DataFrame) -> int:
    """Return the highest row index delivered to the topic plus one, or 0 if there is none."""
    max_index = decode(messages, [ROW_INDEX]).agg(F.max("dataset_row_index")).first()[0]
    return 0 if max_index is None else max(max_index + 1, 0)
