"""Command-line interface. Run ``python -m flowwarden COMMAND --help`` for details on each job."""

from __future__ import annotations

import argparse
import logging
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowwarden.jobs import training, unify
from flowwarden.jobs.archive import archive_store
from flowwarden.jobs.end_to_end import build_detector
from flowwarden.jobs.promotion import retrain_and_promote
from flowwarden.jobs.replay import backfill_missing_flows, replay, resume_replay
from flowwarden.jobs.scoring import explain_alerts, score_store
from flowwarden.learning.forest import STANDARD_FOREST, Detector, ForestSettings
from flowwarden.learning.node_table import export_nodes
from flowwarden.learning.saved_forest import SavedForest
from flowwarden.operators import delivery, metrics, run_reports, traffic
from flowwarden.operators.captures import Captures
from flowwarden.operators.examples import NULL_LABEL_POLICIES
from flowwarden.plans.catalog import QUERIES
from flowwarden.schema import (
    FLOW_FIELDS,
    METADATA_COLUMNS,
    Field,
    get_feature_columns,
    infer_flow_fields,
)
from flowwarden.session import build_session
from flowwarden.sources import storage
from flowwarden.sources.capture_files import read_captures
from flowwarden.sources.keyed_flows import read_keyed_flows
from flowwarden.sources.results import read_results
from flowwarden.sources.tables import overwrite, read_flows, stream_table
from flowwarden.sources.topics import (
    FLOW_TOPIC,
    KAFKA_CONNECTOR,
    KafkaTopic,
    Topic,
    create_folder_topic,
)
from flowwarden.streaming import consumer, scoring
from flowwarden.streaming.monitors import accuracy, attacks, labels, ports, sessions
from flowwarden.streaming.paced_replay import BATCH_SECONDS, DEFAULT_RATE
from flowwarden.streaming.runner import Schedule

OptionAdder = Callable[[argparse.ArgumentParser], object]
Command = Callable[[SparkSession, argparse.Namespace], None]

_COMMANDS: dict[str, tuple[Command, Sequence[OptionAdder]]] = {}
_MAX_DISPLAY_ROWS = 100
_TOPIC_MONITORS = {
    "labels": labels,
    "attacks": attacks,
    "sessions": sessions,
    "ports": ports,
}
_MONITORS = {**_TOPIC_MONITORS, "accuracy": accuracy}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="flowwarden", description="Flow intrusion detection."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_option in options:
            add_option(subparser)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flowwarden").setLevel(logging.INFO)
    needs_connector = getattr(args, "kafka", None) and args.kafka_package
    spark_conf = (
        {"spark.jars.packages": args.kafka_package} if needs_connector else None
    )
    args.run(build_session(f"flowwarden-{args.command}", spark_conf), args)


def _register_command(name: str, *options: OptionAdder) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _option(flag: str, help_text: str, **kwargs) -> OptionAdder:
    return lambda parser: parser.add_argument(flag, help=help_text, **kwargs)


def _path_option(flag: str, help_text: str) -> OptionAdder:
    return _option(flag, help_text, required=True, metavar="PATH")


def _flag_option(flag: str, help_text: str) -> OptionAdder:
    return _option(flag, help_text, action="store_true")


def _add_topic_options(parser: argparse.ArgumentParser) -> None:
    broker_group = parser.add_mutually_exclusive_group(required=True)
    broker_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    broker_group.add_argument(
        "--topic-folder", metavar="PATH", help="folder that stands in for a broker"
    )
    parser.add_argument(
        "--topic", default=FLOW_TOPIC, help="topic name (default: %(default)s)"
    )
    parser.add_argument(
        "--kafka-package",
        default=KAFKA_CONNECTOR,
        help="connector that Spark fetches for --kafka; empty if it is on the class path",
    )


def _add_schedule_options(parser: argparse.ArgumentParser) -> None:
    default_interval = consumer.STORE_SCHEDULE.every_seconds
    parser.add_argument(
        "--every", type=float, default=default_interval, help="seconds between batches"
    )
    parser.add_argument(
        "--catch-up", action="store_true", help="stop when nothing is left to read"
    )
    parser.add_argument(
        "--timeout", type=float, default=0, help="seconds to run; 0 means no end"
    )


def _add_forest_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--trees", type=int, default=STANDARD_FOREST.trees)
    parser.add_argument("--max-depth", type=int, default=STANDARD_FOREST.max_depth)
    parser.add_argument("--seed", type=int, default=STANDARD_FOREST.seed)
    parser.add_argument(
        "--partitions", type=int, help="default: spark.sql.shuffle.partitions"
    )


_CAPTURES_OPTION = _option(
    "--captures", "CSV files, folders or patterns", nargs="+", required=True
)
_OWN_FEATURES_OPTION = _flag_option(
    "--own-features", "take the features from the first file's header"
)
_LIKE_OPTION = _option(
    "--like", "flow table whose column types the messages have", metavar="PATH"
)
_STREAM_FOLDER_OPTION = _path_option(
    "--folder", "folder for the stream's tables and checkpoint"
)


def _load_captures(spark: SparkSession, args: argparse.Namespace) -> Captures:
    captures = read_captures(spark, args.captures)
    return captures.with_own_features() if args.own_features else captures


def _read_unified_flows(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    merged = unify.MergedTable(spark, args.flows)
    return (
        merged.flows()
        if merged.is_started()
        else read_keyed_flows(spark, args.flows, "flow_id")
    )


def _resolve_topic(spark: SparkSession, args: argparse.Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(args.kafka, args.topic)
    return create_folder_topic(spark, args.topic_folder, args.topic)


def _resolve_fields(spark: SparkSession, args: argparse.Namespace) -> Sequence[Field]:
    return (
        infer_flow_fields(read_flows(spark, args.like).schema)
        if args.like
        else FLOW_FIELDS
    )


def _build_schedule(args: argparse.Namespace) -> Schedule:
    return Schedule(None if args.catch_up else args.every, args.timeout)


def _build_forest_settings(args: argparse.Namespace) -> ForestSettings:
    return ForestSettings(
        args.trees, args.max_depth, seed=args.seed, partitions=args.partitions
    )


@contextmanager
def _graceful_interrupt() -> Iterator[Callable[[], bool]]:
    """Yield a callable that reports whether SIGINT (Ctrl+C) has been received.

    The first signal only sets the flag; a second one goes to the previous handler.
    """
    interrupted = threading.Event()
    previous_handler = signal.getsignal(signal.SIGINT)

    def handle_sigint(*_) -> None:
        interrupted.set()
        signal.signal(signal.SIGINT, previous_handler)

    signal.signal(signal.SIGINT, handle_sigint)
    try:
        yield interrupted.is_set
    finally:
        signal.signal(signal.SIGINT, previous_handler)


def _get_trained_detector(spark: SparkSession, args: argparse.Namespace) -> Detector:
    detector = Detector.load(spark, args.model)
    if detector.blank:
        raise SystemExit(
            f"The model in {args.model} had no examples to learn from; train it again"
        )
    return detector


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=60)


@_register_command(
    "clean",
    _CAPTURES_OPTION,
    _OWN_FEATURES_OPTION,
    _path_option("--output", "unified table to overwrite"),
)
def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean CSV captures and combine them into a unified flow table."""
    for path in args.captures:
        storage.validate_no_path_overlap(spark, path, args.output)
    report = unify.unify_captures(_load_captures(spark, args), args.output)
    _show(report.files.orderBy("regular_file", "source_file"))
    _show(
        traffic.get_top_labels(traffic.count_by_label(read_flows(spark, args.output)))
    )


@_register_command(
    "validate",
    _CAPTURES_OPTION,
    _OWN_FEATURES_OPTION,
    _path_option("--output", "record table to overwrite"),
)
def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate CSV capture records and mark each as accepted or quarantined."""
    for path in args.captures:
        storage.validate_no_path_overlap(spark, path, args.output)
    _show(
        unify.quarantine_captures(_load_captures(spark, args), args.output)
        .groupBy("reason")
        .count()
    )


@_register_command(
    "merge",
    _CAPTURES_OPTION,
    _path_option("--folder", "folder of the merged table"),
    _option(
        "--adopt", "unified table that a new merged table starts from", metavar="PATH"
    ),
)
def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new captures into a flow table, replacing data from redelivered files."""
    table = unify.MergedTable(spark, args.folder)
    if args.adopt:
        table.adopt(read_flows(spark, args.adopt))
    table.load_files(args.captures)
    _show(table.loads().orderBy("arrived_at", ascending=False))


@_register_command(
    "replay",
    _path_option("--flows", "unified table"),
    _add_topic_options,
    _option(
        "--rate",
        "messages a second; 0 means no waiting",
        type=float,
        default=DEFAULT_RATE,
    ),
    _option("--skip", "rows to leave out at the start", type=int, default=0),
    _option("--limit", "most rows to send", type=int),
    _flag_option(
        "--resume", "go on after the last row in the topic instead of after --skip"
    ),
    _option("--workspace", "folder from which a stopped run goes on", metavar="PATH"),
    _option(
        "--batch-seconds",
        "seconds of messages in a batch",
        type=float,
        default=BATCH_SECONDS,
    ),
)
def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish flows to a topic as numbered JSON messages. Ctrl+C stops after the current batch."""
    flows = _read_unified_flows(spark, args)
    topic = _resolve_topic(spark, args)
    replay_fn = resume_replay if args.resume else partial(replay, skip=args.skip)
    with _graceful_interrupt() as interrupted:
        report = replay_fn(
            flows,
            topic,
            rate=args.rate,
            limit=args.limit,
            workspace=args.workspace,
            batch_seconds=args.batch_seconds,
            interrupted=interrupted,
        )
    print(f"Sent {report.sent_rows} messages at {report.average_rate:.1f} a second.")
    print(f"The next chunk starts with --skip {report.next_skip}.")


@_register_command(
    "repair", _path_option("--flows", "unified table"), _add_topic_options
)
def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill flows that are missing from a topic."""
    backfill_missing_flows(
        _read_unified_flows(spark, args), _resolve_topic(spark, args)
    )


@_register_command("probe", _add_topic_options)
def _probe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count a topic's messages and show the first message in each partition."""
    _show(
        delivery.probe_topic(spark, _resolve_topic(spark, args)).orderBy(
            "partition_no", "offset_no"
        )
    )


@_register_command("gate", _path_option("--flows", "unified table"), _add_topic_options)
def _gate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fail unless the topic's message count matches the flow table's row count."""
    counts_df = delivery.reconcile_row_counts(
        _read_unified_flows(spark, args), _resolve_topic(spark, args).read(spark)
    )
    _show(counts_df.orderBy("file_passed", "source_file"))
    delivery.assert_row_count_check_passed(counts_df)


@_register_command(
    "preview",
    _add_topic_options,
    _LIKE_OPTION,
    _option(
        "--timeout",
        "seconds to run; 0 means no end",
        type=float,
        default=consumer.PREVIEW_SCHEDULE.timeout_seconds,
    ),
)
def _preview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print five parsed flows from a topic every five seconds."""
    schedule = replace(consumer.PREVIEW_SCHEDULE, timeout_seconds=args.timeout)
    consumer.preview(
        _resolve_topic(spark, args).read_stream(spark),
        _resolve_fields(spark, args),
        schedule,
    )


@_register_command(
    "consume",
    _add_topic_options,
    _path_option("--store", "table to append to"),
    _path_option("--checkpoint", "the stream's checkpoint"),
    _option("--quarantine", "table for faulty messages", metavar="PATH"),
    _option(
        "--progress",
        "table for the size, rate and backlog of each batch",
        metavar="PATH",
    ),
    _flag_option(
        "--keep-replay-columns", "also store each message's sent time and row index"
    ),
    _LIKE_OPTION,
    _add_schedule_options,
)
def _consume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse a topic's messages and append them to the store."""
    topic = _resolve_topic(spark, args)
    consumer.consume(
        topic.read_stream(spark),
        args.store,
        args.checkpoint,
        args.quarantine,
        _resolve_fields(spark, args),
        args.keep_replay_columns,
        _build_schedule(args),
        consumer.ProgressReport(spark, topic, args.progress) if args.progress else None,
    )


@_register_command(
    "archive",
    _path_option("--store", "the store"),
    _path_option("--output", "archive to write"),
)
def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the store into an archive and validate the result."""
    _show(archive_store(spark, args.store, args.output).groupBy("stored_day").count())


@_register_command(
    "prepare",
    _path_option("--store", "the store, or any table of labelled flows"),
    _path_option("--output", "training table to overwrite"),
    _option("--expected-rows", "fail unless the store has this many rows", type=int),
    _option(
        "--null-label",
        "what no label means",
        choices=NULL_LABEL_POLICIES,
        default="attack",
    ),
)
def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the training table with features and a binary label."""
    storage.validate_no_path_overlap(spark, args.store, args.output)
    store_df = read_keyed_flows(spark, args.store, "record_id")
    training.prepare_training_table(
        store_df, args.output, args.expected_rows, args.null_label
    )
    _show(
        read_flows(spark, args.output)
        .groupBy("binary_label")
        .count()
        .orderBy("binary_label")
    )


@_register_command(
    "vectors",
    _path_option("--input", "training table or store"),
    _path_option("--output", "table of vectors to overwrite"),
    _flag_option(
        "--strict", "fail on a null or NaN feature instead of setting its flow aside"
    ),
)
def _vectors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a feature vector and binary label for each flow."""
    storage.validate_no_path_overlap(spark, args.input, args.output)
    flows = read_keyed_flows(spark, args.input, "record_id")
    training.write_feature_vectors(flows, args.output, args.strict)


@_register_command(
    "train",
    _path_option("--input", "training table or store"),
    _path_option("--model", "model to overwrite"),
    _path_option("--results", "folder for the result files"),
    _flag_option(
        "--attack-types", "name the attack instead of raising an alarm; needs a store"
    ),
    _add_forest_options,
)
def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, evaluate and save a random forest."""
    storage.validate_no_path_overlap(spark, args.input, args.model)
    train_fn = (
        training.train_attack_types if args.attack_types else training.train_binary
    )
    flows = read_keyed_flows(spark, args.input, "record_id")
    run = train_fn(flows, args.model, args.results, _build_forest_settings(args))
    _show(metrics.overall_metrics(run.confusion))
    _show(run.confusion)
    _show(run.detector.top_features(spark))


@_register_command(
    "scalability",
    _path_option("--input", "training table or store"),
    _path_option("--results", "folder for the result file"),
    _add_forest_options,
)
def _scalability(spark: SparkSession, args: argparse.Namespace) -> None:
    """Benchmark training time on a quarter, half and all of the flows."""
    flows = read_keyed_flows(spark, args.input, "record_id")
    _show(
        training.run_scaling_experiment(
            flows, args.results, _build_forest_settings(args)
        )
    )


@_register_command(
    "export",
    _path_option("--model", "binary model"),
    _path_option("--forest", "table to write"),
)
def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a saved binary classifier as a table of tree nodes."""
    storage.validate_no_path_overlap(spark, args.model, args.forest)
    nodes = export_nodes(spark, args.model, _get_trained_detector(spark, args).features)
    overwrite(nodes, args.forest)


@_register_command(
    "score",
    _path_option("--store", "the store"),
    _path_option("--forest", "table of tree nodes"),
    _path_option("--output", "prediction table to overwrite"),
)
def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Classify every stored flow with a saved forest."""
    storage.validate_no_path_overlap(spark, args.store, args.output)
    store_df = read_keyed_flows(spark, args.store, "record_id")
    forest = SavedForest(
        spark.read.parquet(args.forest), get_feature_columns(store_df.schema)
    )
    score_store(store_df, forest, args.output)


@_register_command(
    "explain",
    _path_option("--store", "the store"),
    _path_option("--forest", "table of tree nodes"),
    _path_option("--output", "table of explanations to overwrite"),
)
def _explain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the top three features for each alert a saved forest raises on the store."""
    storage.validate_no_path_overlap(spark, args.store, args.output)
    store_df = read_keyed_flows(spark, args.store, "record_id")
    forest = SavedForest(
        spark.read.parquet(args.forest), get_feature_columns(store_df.schema)
    )
    overwrite(explain_alerts(store_df, forest), args.output)


@_register_command(
    "retrain",
    _path_option("--store", "the store"),
    _path_option("--forest", "table of tree nodes that is in service"),
    _path_option("--results", "folder for both forests' result files"),
    _add_forest_options,
)
def _retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain on earlier days and promote the model if it beats the saved one on the latest day."""
    store_df = read_keyed_flows(spark, args.store, "record_id")
    evaluation_df = retrain_and_promote(
        store_df, args.forest, args.results, _build_forest_settings(args)
    )
    _show(evaluation_df.groupBy("promoted").count())


@_register_command(
    "alert",
    _add_topic_options,
    _path_option("--forest", "table of tree nodes"),
    _STREAM_FOLDER_OPTION,
    _LIKE_OPTION,
    _add_schedule_options,
)
def _alert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Raise an alert for every live flow that a saved forest classifies as an attack."""
    messages = _resolve_topic(spark, args).read_stream(spark)
    fields = _resolve_fields(spark, args)
    features = [
        field.column for field in fields if field.column not in METADATA_COLUMNS
    ]
    forest = SavedForest(spark.read.parquet(args.forest), features)
    scoring.raise_alerts(messages, forest, args.folder, fields, _build_schedule(args))


@_register_command(
    "classify",
    _add_topic_options,
    _path_option("--model", "binary model"),
    _STREAM_FOLDER_OPTION,
    _LIKE_OPTION,
    _add_schedule_options,
)
def _classify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Record a saved model's prediction for every live flow."""
    detector = _get_trained_detector(spark, args)
    messages = _resolve_topic(spark, args).read_stream(spark)
    scoring.classify(
        messages,
        detector,
        args.folder,
        _resolve_fields(spark, args),
        _build_schedule(args),
    )


@_register_command(
    "watch",
    _option("monitor", "what to keep track of", choices=list(_TOPIC_MONITORS)),
    _add_topic_options,
    _STREAM_FOLDER_OPTION,
    _add_schedule_options,
)
def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Monitor a topic's labels, attack volume, sessions or busiest ports."""
    messages = _resolve_topic(spark, args).read_stream(spark)
    _TOPIC_MONITORS[args.monitor].track(messages, args.folder, _build_schedule(args))


@_register_command(
    "accuracy",
    _path_option("--verdicts", "log of verdicts"),
    _STREAM_FOLDER_OPTION,
    _add_schedule_options,
)
def _accuracy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Monitor each detector's hourly accuracy."""
    accuracy.track(
        stream_table(spark, args.verdicts), args.folder, _build_schedule(args)
    )


@_register_command(
    "view",
    _option("monitor", "what to show", choices=list(_MONITORS)),
    _STREAM_FOLDER_OPTION,
)
def _view(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the current results of the watch or accuracy command."""
    _show(_MONITORS[args.monitor].view(spark, args.folder))


@_register_command(
    "dashboard",
    _path_option("--store", "the store"),
    _path_option(
        "--results", "folder of one run's result files, or of several run_id=N folders"
    ),
    _option("--output", "table of figures to overwrite", metavar="PATH"),
)
def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute all dashboard metrics."""
    store_df = read_flows(spark, args.store)
    results = read_results(spark, args.results)
    dashboard_df = run_reports.build_dashboard(store_df, results)
    if args.output:
        storage.validate_no_path_overlap(spark, args.store, args.output)
        overwrite(dashboard_df, args.output)
    _show(dashboard_df.orderBy("section", "item"))


@_register_command(
    "build",
    _CAPTURES_OPTION,
    _OWN_FEATURES_OPTION,
    _path_option("--folder", "folder for all stages"),
    _add_forest_options,
)
def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full pipeline from CSV captures to a saved detector, resuming an interrupted run."""
    _show(
        build_detector(
            _load_captures(spark, args), args.folder, _build_forest_settings(args)
        )
    )


@_register_command(
    "query",
    _option("name", "one of: %(choices)s", choices=sorted(QUERIES), metavar="NAME"),
    _path_option("--data", "folder of the tables"),
    _option("--output", "new table for the whole result", metavar="PATH"),
)
def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of tables."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)
