"""Helpers to start, monitor and stop a streaming query."""

from __future__ import annotations

import math
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress

_POLL_SECONDS = 0.1


@dataclass(frozen=True)
class Schedule:
    """Trigger and timeout settings for a streaming query.

    If ``every_seconds`` is None, the query processes all available data and stops. A
    ``timeout_seconds`` of 0 disables the timeout.
    """

    every_seconds: float | None = None
    timeout_seconds: float = 0


CATCH_UP = Schedule()


def run_stream(
    writer: DataStreamWriter,
    checkpoint: str,
    schedule: Schedule = CATCH_UP,
    until: Callable[[], bool] = lambda: False,
    on_progress: Callable[[StreamingQueryProgress], None] | None = None,
) -> None:
    """Run a streaming query until it terminates, times out or ``until`` returns True.

    Query failures are propagated. ``on_progress`` is called once per completed batch.
    """
    if schedule.every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{schedule.every_seconds} seconds")
    deadline = time.monotonic() + (schedule.timeout_seconds or math.inf)
    query = writer.option("checkpointLocation", checkpoint).start()
    last_reported_id, terminated = -1, False
    try:
        while not terminated:
            if until() or time.monotonic() >= deadline:
                query.stop()
            terminated = query.awaitTermination(_POLL_SECONDS)
            if (
                on_progress
                and (last_progress := query.lastProgress)
                and last_progress.batchId > last_reported_id
            ):
                for progress in query.recentProgress:
                    if (
                        progress.batchId > last_reported_id
                        and "addBatch" in progress.durationMs
                    ):
                        on_progress(progress)
                        last_reported_id = progress.batchId
    finally:
        query.stop()
