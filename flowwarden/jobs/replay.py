"""Publish the unified table to a topic."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flowwarden.operators.messages import encode
from flowwarden.operators.replay import (
    next_skip,
    index_flows,
    get_slice_end,
    find_undelivered_flows,
)
from flowwarden.sources.storage import create_scratch_folder
from flowwarden.sources.topics import Topic
from flowwarden.streaming.paced_replay import BATCH_SECONDS, replay_paced

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReplayReport:
    """Rows sent, messages per second (including indexing time), and the offset to resume from."""

    sent_rows: int
    average_rate: float
    next_skip: int


def replay(
    flows: DataFrame,
    topic: Topic,
    rate: float = 0,
    skip: int = 0,
    limit: int | None = None,
    workspace: str | None = None,
    send_id: str | None = None,
    batch_seconds: float = BATCH_SECONDS,
    interrupted: Callable[[], bool] | None = None,
) -> ReplayReport:
    """Publish up to ``limit`` flows, starting at row offset ``skip``.

    By default this runs as one unthrottled batch job, which is a no-op if the topic has already
    accepted ``send_id``. It runs as a stream instead when given a ``rate`` limit, a ``workspace``
    for resuming a stopped run, or an ``interrupted`` callback that signals when to stop.
    """
    start_time = time.perf_counter()
    if rate or workspace or interrupted:
        workspace = workspace or create_scratch_folder(flows.sparkSession, "replay")
        sent_rows, end_offset = replay_paced(
            flows, topic, workspace, rate, skip, limit, batch_seconds, interrupted
        )
    else:
        messages = encode(index_flows(flows, skip, limit))
        sent_rows = topic.publish(messages, skip, send_id or uuid.uuid4().hex)
        end_offset = get_slice_end(flows.count(), skip, limit)
    average_rate = sent_rows / (time.perf_counter() - start_time)
    logger.info(
        "Sent %d flows at %.1f/s from row %d on; next skip %d",
        sent_rows,
        average_rate,
        skip,
        end_offset,
    )
    return ReplayReport(sent_rows, average_rate, end_offset)


def resume_replay(
    flows: DataFrame, topic: Topic, archived: DataFrame | None = None, **options
) -> ReplayReport:
    """Resume :func:`replay` after the highest row index in the topic or ``archived`` messages."""
    delivered_df = _read_delivered_messages(flows.sparkSession, topic, archived)
    return replay(
        flows, topic, skip=min(next_skip(delivered_df), flows.count()), **options
    )


def backfill_missing_flows(
    flows: DataFrame, topic: Topic, archived: DataFrame | None = None
) -> int:
    """Publish flows missing from both the topic and ``archived`` in one job; return the count."""
    missing_df = find_undelivered_flows(
        flows, _read_delivered_messages(flows.sparkSession, topic, archived)
    )
    sent_rows = topic.publish(encode(missing_df), 0, uuid.uuid4().hex)
    logger.info("Sent the %d flows that the topic lacked", sent_rows)
    return sent_rows


def _read_delivered_messages(
    spark: SparkSession, topic: Topic, archived: DataFrame | None
) -> DataFrame:
    return (
        topic.read(spark)
        if archived is None
        else topic.read(spark).unionByName(archived)
    )
