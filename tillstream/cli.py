"""Run the commerce event jobs and reports."""

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import (
    adoption,
    compaction,
    merges,
    publish,
    quarantine,
    refresh,
    transform,
)
from tillstream.jobs.erasure import erase_inactive_users
from tillstream.operators import landing_files
from tillstream.plans import REPORTS
from tillstream.schemas import PAYLOAD_SCHEMAS, TRANSACTION_TOPIC, USER_TOPIC
from tillstream.session import build_session
from tillstream.sources.bucketed_table import list_obsolete_paths
from tillstream.sources.folders import list_child_names
from tillstream.sources.landing import LAYOUTS, open_landing
from tillstream.sources.parquet import stream_parquet
from tillstream.sources.tables import read_table
from tillstream.sources.topics import KafkaLog, MessageLog, ParquetLog
from tillstream.streaming.catalog import JOBS
from tillstream.streaming.gold import run_incremental_gold
from tillstream.streaming.ingest import DEFAULT_DURATION, DEFAULT_TOPICS, ingest_batch

# A command returns either a DataFrame to show or write, or a message to print.
Command = Callable[[SparkSession, Namespace], DataFrame | str]

_FOLDER_HELP = {
    "landing": "the landing folder",
    "gold": "the folder of the gold tables",
    "progress": "where the job records how far it has read",
    "root": "the folder that holds landing, gold and progress",
    "target": "the folder that the job keeps",
    "quarantine": "the folder of the quarantine table",
    "source": "a folder of gold tables with money as floating-point numbers",
    "records": "a Parquet table with the payload's columns",
    "data": "the folder of the raw tables",
}

_PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    result = args.run(spark or build_session(f"tillstream {args.command}"), args)
    if isinstance(result, str):
        print(result)
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(_PREVIEW_ROWS, truncate=60)


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = ArgumentParser(prog="tillstream", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *folders: str, returns_df: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=_FOLDER_HELP[folder]
            )
        if returns_df:
            subparser.add_argument(
                "--output", help="a new folder for the whole result, as Parquet"
            )
        return subparser

    ingest_parser = _add_subscription_args(
        add_command("ingest", _ingest, "landing", "progress")
    )
    _add_duration_arg(ingest_parser, DEFAULT_DURATION)
    _add_duration_arg(
        _add_subscription_args(add_command("run", _run, "root", returns_df=True)), None
    )
    _add_archived_arg(add_command("transform", _transform, "landing", "gold"))
    _add_archived_arg(
        add_command("backfill", _backfill, "landing", "gold")
    ).add_argument("--batches", nargs="+", help="the batches to reload; all by default")
    _add_archived_arg(add_command("check", _check, "landing", "gold", returns_df=True))
    add_command(
        "incremental", _incremental, "landing", "gold", "progress"
    ).add_argument(
        "--layout",
        choices=LAYOUTS,
        default="lines",
        help="how the envelopes are stored",
    )
    add_command("refresh", _refresh, "gold", returns_df=True)
    add_command("adopt", _migrate, "source", "gold")
    add_command("compact", _compact, "gold", "target")
    _add_archived_arg(add_command("audit", _audit, "landing", returns_df=True))
    _add_subscription_args(add_command("quarantine", _quarantine, "target", "progress"))
    _add_kafka_args(add_command("replay", _replay, "quarantine"))
    add_command("merge", _merge, "data", "target")
    add_command("obsolete", _list_obsolete_versions, "target")
    _add_archived_arg(
        add_command("erase", _erase, "landing", "gold", "data", "target")
    ).add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        required=True,
        help="keep who was seen since then",
    )

    follow_parser = add_command("follow", _run_stream, "target")
    _add_kafka_args(follow_parser)
    follow_parser.add_argument(
        "--interval", help='keep running, such as every "1 minute"'
    )
    for subparser in (
        follow_parser,
        add_command("show", _show, "target", returns_df=True),
    ):
        subparser.add_argument("job", choices=JOBS, help="the streaming job")

    publish_parser = add_command("publish", _publish, "records")
    _add_kafka_args(publish_parser)
    publish_parser.add_argument(
        "--payload", choices=PAYLOAD_SCHEMAS, required=True, help="the kind of record"
    )
    publish_parser.add_argument(
        "--topic", help="the topic, if not named like the payload"
    )
    publish_parser.add_argument(
        "--progress", help="send only what is new since the run recorded here"
    )

    report_parser = add_command("report", _report, "data", returns_df=True)
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of the reports below"
    )
    report_parser.epilog = "\n".join(
        f"{name:30}{REPORTS[name].__doc__}" for name in sorted(REPORTS)
    )
    return parser


def _add_kafka_args(parser: ArgumentParser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--bootstrap-servers", help="the Kafka brokers, as host:port,..."
    )
    backend_group.add_argument(
        "--log", help="a Parquet table of messages to use instead of Kafka"
    )
    parser.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="an option for Spark's connector, such as startingOffsets earliest",
    )


def _add_archived_arg(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--archived",
        action="store_true",
        help="landing is a Parquet table with a row per file",
    )
    return parser


def _add_subscription_args(parser: ArgumentParser) -> ArgumentParser:
    _add_kafka_args(parser)
    parser.add_argument(
        "--topics", default=DEFAULT_TOPICS, help="comma-separated topic names"
    )
    return parser


def _add_duration_arg(parser: ArgumentParser, default_duration: float | None) -> None:
    duration_group = parser.add_mutually_exclusive_group()
    duration_group.add_argument("--duration", type=float, help="seconds to listen for")
    duration_group.add_argument(
        "--drain",
        dest="duration",
        action="store_const",
        const=None,
        help="stop once caught up",
    )
    parser.set_defaults(duration=default_duration)


def _build_message_log(args: Namespace) -> MessageLog:
    if args.log:
        return ParquetLog(args.log, dict(args.option))
    return KafkaLog(args.bootstrap_servers, dict(args.option))


def _ingest(spark: SparkSession, args: Namespace) -> str:
    """Land new messages as JSON envelopes, listening for 40 seconds by default."""
    count = ingest_batch(
        spark,
        _build_message_log(args),
        args.landing,
        args.progress,
        args.topics,
        args.duration,
    )
    return f"Landed {count} messages"


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest until caught up, bring gold up to date and compute the dashboard tiles."""
    return refresh.scheduled_run(
        spark, _build_message_log(args), args.root, args.topics, args.duration
    )


def _transform(spark: SparkSession, args: Namespace) -> str:
    """Load the latest landing batch into gold."""
    batch = transform.transform_latest_batch(
        spark, args.landing, args.gold, args.archived
    )
    return "Nothing has landed yet" if batch is None else f"Loaded {batch}"


def _backfill(spark: SparkSession, args: Namespace) -> str:
    """Load landing batches into gold, overwriting their previous output."""
    batches = transform.backfill(
        spark, args.landing, args.gold, args.batches, args.archived
    )
    return f"Loaded {len(batches)} batches"


def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the batches that are missing or incomplete in gold."""
    batch_states = transform.check_gold(spark, args.landing, args.gold, args.archived)
    return batch_states.filter(batch_states.state != "complete")


def _incremental(spark: SparkSession, args: Namespace) -> str:
    """Load the envelopes that landed since the last run into gold."""
    run_incremental_gold(spark, args.landing, args.gold, args.progress, args.layout)
    return "Gold is up to date"


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the dashboard's tiles and charts from gold."""
    return refresh.refresh_dashboard(spark, args.gold)


def _migrate(spark: SparkSession, args: Namespace) -> str:
    """Migrate gold tables from floating-point amounts to decimals exact to the cent."""
    return (
        f"Adopted {len(adoption.migrate_gold(spark, args.source, args.gold))} batches"
    )


def _compact(spark: SparkSession, args: Namespace) -> str:
    """Compact the transaction fact table by event date."""
    compaction.compact_transactions(spark, args.gold, args.target)
    return f"Wrote {args.target}"


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the files in a landing folder with their health status."""
    files = open_landing(spark, args.landing, args.archived).files()
    return landing_files.audit(files, with_lines=not args.archived)


def _quarantine(spark: SparkSession, args: Namespace) -> str:
    """Quarantine new messages that cannot be decoded, with their raw bytes and failure reason."""
    quarantine.quarantine_new_messages(
        spark, _build_message_log(args), args.topics, args.target, args.progress
    )
    return f"Updated {args.target}"


def _replay(spark: SparkSession, args: Namespace) -> str:
    """Repair and republish recoverable messages from the quarantine table."""
    return f"Replayed {quarantine.replay_quarantine(spark, args.quarantine, _build_message_log(args))} messages"


def _merge(spark: SparkSession, args: Namespace) -> str:
    """Merge a batch of events into the full-history dimensions and the transaction status table."""
    transactions = read_table(spark, args.data, TRANSACTION_TOPIC)
    merges.merge_dimensions(
        transactions, read_table(spark, args.data, USER_TOPIC), args.target
    )
    merges.upsert_transaction_status(transactions, f"{args.target}/transaction_status")
    return f"Updated {args.target}"


def _erase(spark: SparkSession, args: Namespace) -> str:
    """Copy landing and gold, excluding inactive users. The originals must be deleted separately."""
    events = [read_table(spark, args.data, topic) for topic in PAYLOAD_SCHEMAS]
    output_path = erase_inactive_users(
        spark, args.landing, args.gold, args.cutoff, events, args.target, args.archived
    )
    return f"Wrote {output_path}; {args.landing} and {args.gold} still hold every user"


def _run_stream(spark: SparkSession, args: Namespace) -> str:
    """Run a streaming job on the message log, until caught up or on a trigger interval."""
    JOBS[args.job](spark, args.target).follow(
        _build_message_log(args), args.interval
    ).awaitTermination()
    return f"Updated {args.target}"


def _show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a streaming job's output table, even while the job is running."""
    return JOBS[args.job](spark, args.target).read()


def _list_obsolete_versions(spark: SparkSession, args: Namespace) -> str:
    """List the obsolete table versions in a job's folder without deleting them."""
    table_paths = [
        args.target,
        *(f"{args.target}/{name}" for name in list_child_names(spark, args.target)),
    ]
    return "\n".join(
        path
        for table_path in table_paths
        for path in list_obsolete_paths(spark, table_path)
    )


def _publish(spark: SparkSession, args: Namespace) -> str:
    """Publish stored records as JSON messages keyed by user."""
    schema = PAYLOAD_SCHEMAS[args.payload]
    topic = args.topic or args.payload
    if args.progress:
        records = stream_parquet(spark, schema, args.records)
    else:
        records = spark.read.schema(schema).parquet(args.records)
    publish.publish_events(
        records, schema, _build_message_log(args), topic, args.progress
    )
    return f"Published to {topic}"


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named report on a folder of raw tables."""
    return REPORTS[args.name](spark, args.data)
