"""Streaming inference with trained detectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flowwarden.functions.rows import is_complete
from flowwarden.learning.forest import Detector
from flowwarden.learning.saved_forest import SavedForest
from flowwarden.operators.examples import with_features
from flowwarden.operators.messages import decode
from flowwarden.schema import FLOW_FIELDS, Field
from flowwarden.sources.storage import cached
from flowwarden.streaming.batch_table import BatchTable
from flowwarden.streaming.runner import CATCH_UP, Schedule, run_stream

_MESSAGE_COLUMNS = ("partition_no", "offset_no", "broker_ts")
_ALERT_DETAIL_COLUMNS = ("destination_port", "label")


def raise_alerts(
    messages: DataFrame,
    forest: SavedForest,
    folder: str,
    fields: Sequence[Field] = FLOW_FIELDS,
    schedule: Schedule = CATCH_UP,
) -> DataFrame:
    """Append predicted attacks to the ``alerts`` table in ``folder`` and return that table.

    Messages with a null or NaN feature cannot be scored and are written to ``unscored`` with their
    payload.
    """
    spark = messages.sparkSession
    checkpoint = f"{folder}/checkpoint"
    alerts = BatchTable(f"{folder}/alerts")
    unscored = BatchTable(f"{folder}/unscored")
    alerts.require_checkpoint(spark, checkpoint)
    detail_columns = [
        field.column for field in fields if field.column in _ALERT_DETAIL_COLUMNS
    ]
    alert_columns = (*_MESSAGE_COLUMNS, *detail_columns, "attack_probability")

    def score_and_route(batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = forest.score(batch_df).filter("NOT prediction <=> 0")
        with cached(
            flagged_df.select(*alert_columns, "prediction", "payload")
        ) as flagged_df:
            alerts.write(
                flagged_df.filter("prediction = 1").select(*alert_columns), batch_id
            )
            unscored_df = flagged_df.filter("prediction IS NULL")
            unscored.write(unscored_df.select(*_MESSAGE_COLUMNS, "payload"), batch_id)

    flows = with_features(
        decode(messages, fields), forest.features, keep=detail_columns
    )
    run_stream(flows.writeStream.foreachBatch(score_and_route), checkpoint, schedule)
    schema = (
        flows.selectExpr("*", "0D AS attack_probability").select(*alert_columns).schema
    )
    return alerts.read(spark, schema).drop("batch_id")


def classify(
    messages: DataFrame,
    detector: Detector,
    folder: str,
    fields: Sequence[Field] = FLOW_FIELDS,
    schedule: Schedule = CATCH_UP,
) -> DataFrame:
    """Score complete messages, append to ``predictions`` in ``folder`` and return that table."""
    examples = with_features(decode(messages, fields), detector.features).filter(
        is_complete()
    )
    predictions = detector.predict(examples).select(
        "partition_no", "offset_no", "binary_label", "attack_probability", "prediction"
    )
    output_path = f"{folder}/predictions"
    writer = predictions.writeStream.format("parquet").option("path", output_path)
    run_stream(writer, f"{folder}/checkpoint", schedule)
    return messages.sparkSession.read.schema(predictions.schema).parquet(output_path)
