"""Heavy-hitter detection for destination ports that receive at least 1% of traffic.

A fixed-size Misra-Gries summary is maintained across batches, so state stays bounded even during a
port scan. Each estimate undercounts by less than 0.1% of the total flow count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from flowwarden.operators.messages import decode
from flowwarden.schema import get_fields
from flowwarden.sources.storage import cached
from flowwarden.sources.tables import create_dataframe
from flowwarden.streaming.live_tables import SnapshotTable
from flowwarden.streaming.runner import CATCH_UP, Schedule

HEAVY_HITTER_PERCENT = 1
MAX_COUNTERS = 1000

_SUMMARY_SCHEMA = "destination_port bigint, flows bigint"
_HEAVY_HITTERS_SCHEMA = (
    "destination_port bigint, estimated_flows bigint, total_flows bigint"
)


def track(messages: DataFrame, folder: str, schedule: Schedule = CATCH_UP) -> None:
    """Merge each batch's exact port counts into the ``summary`` table."""
    table = summary(folder)

    def update_summary(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        combined_df = batch_df.unionByName(table.read(spark, batch_id))
        with cached(
            combined_df.groupBy("destination_port").agg(F.sum("flows").alias("flows"))
        ) as counts:
            total = counts.agg(F.sum("flows")).first()[0] or 0
            counters = _prune_counters(counts)
        rows = [*counters.items(), (None, total - sum(counters.values()))]
        table.write(
            create_dataframe(spark, rows, _SUMMARY_SCHEMA).coalesce(1), batch_id
        )

    ports = (
        decode(messages, get_fields("destination_port"))
        .filter("destination_port IS NOT NULL")
        .selectExpr("destination_port", "1L AS flows")
    )
    table.follow(ports, f"{folder}/checkpoint", schedule, update_summary)


def view(spark: SparkSession, folder: str) -> DataFrame:
    """Return heavy hitters with their estimated counts and the exact total of flows with a port."""
    counters = dict(summary(folder).read(spark).collect())
    total = sum(counters.values())
    max_undercount = counters.pop(None, 0) // (MAX_COUNTERS + 1)
    heavy_hitters = [
        (port, flows, total)
        for port, flows in counters.items()
        if (flows + max_undercount) * 100 >= total * HEAVY_HITTER_PERCENT
    ]
    return create_dataframe(spark, heavy_hitters, _HEAVY_HITTERS_SCHEMA)


def summary(folder: str) -> SnapshotTable:
    """Return the table of counters. Its null-port row holds the flow count removed by pruning."""
    return SnapshotTable(f"{folder}/summary", _SUMMARY_SCHEMA)


def _prune_counters(counts: DataFrame) -> dict[int, int]:
    """Decrement all counts by the smallest amount that leaves at most ``MAX_COUNTERS`` positive."""
    ports = counts.filter("destination_port IS NOT NULL")
    top_ports = ports.orderBy(desc("flows")).limit(MAX_COUNTERS + 1).collect()
    decrement = top_ports[-1].flows if len(top_ports) > MAX_COUNTERS else 0
    return {port: flows - decrement for port, flows in top_ports if flows > decrement}
