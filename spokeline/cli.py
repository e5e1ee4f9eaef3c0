"""Trip analytics on Spark: ingest CSV files, publish daily results and maintain tables."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from spokeline.analytics import stations
from spokeline.analytics.results import RESULT_TOPICS, ResultTopics
from spokeline.analytics.trips import parse_valid_trips
from spokeline.jobs import recompute
from spokeline.jobs.customers import CustomersTable
from spokeline.jobs.daily_table import DailyResultsTable
from spokeline.jobs.end_to_end import ingest_and_analyse
from spokeline.jobs.ingest import ingest_csv
from spokeline.jobs.trip_tables import TABLE_CSV_FORMAT, CurrentTrips, LoadedTrips
from spokeline.plans import get_named_queries
from spokeline.session import build_session
from spokeline.sources.csv_files import CsvFormat
from spokeline.sources.folders import Folder
from spokeline.sources.tables import Namespace
from spokeline.sources.text_lines import name_of_pieces, relative_name
from spokeline.sources.topics import (
    EVENT_TOPICS,
    INPUT_TOPIC,
    MIRROR_TOPIC,
    Broker,
    FolderBroker,
    KafkaBroker,
)
from spokeline.streaming import activity, daily, mirror
from spokeline.streaming.csv_ingest import watch_folder
from spokeline.streaming.live_tables import (
    BikePositions,
    TripLandingTables,
    StationTotals,
)
from spokeline.streaming.partitioned import DATE_PARTITIONS, PartitionedDailyMetrics
from spokeline.streaming.runtime import NO_GRACE, StreamJob
from spokeline.streaming.supervisor import SAVE_INTERVAL, LiveDailyMetrics

Arguments = argparse.Namespace

_LIVE_TABLES = {
    "trips": TripLandingTables,
    "station-totals": StationTotals,
    "bike-positions": BikePositions,
}
_TRIP_TABLES = {
    "landed": lambda namespace: TripLandingTables(namespace).trips,
    "loaded": lambda namespace: LoadedTrips(namespace).trips,
    "merged": lambda namespace: CurrentTrips(namespace).table,
}
_FEEDS = (
    "day-totals",
    "distinct-day-totals",
    "sliding-top-stations",
    "busy-spells",
    "surges",
    "mirror-check",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spokeline").setLevel(logging.INFO)
    try:
        args.run(args)
    except (FileNotFoundError, ValueError) as error:
        print(f"spokeline: {error}", file=sys.stderr)
        return 1
    return 0


def _ingest(args: Arguments) -> None:
    """Publish the records of CSV files as numbered JSON events."""
    event_count = ingest_csv(
        _spark(),
        args.input,
        _build_broker(args),
        args.topics,
        args.max_records,
        csv_format=_build_csv_format(args),
    )
    print(f"Events sent: {event_count}")


def _watch(args: Arguments) -> None:
    """Publish CSV files as they arrive in a folder, each exactly once."""
    read_options = {
        "csv_format": _build_csv_format(args),
        "batch_bytes": args.batch_bytes,
    }
    watch_folder(
        _spark(),
        args.input,
        _build_broker(args),
        _build_stream_job(args),
        args.topics,
        **read_options,
    ).awaitTermination()


def _daily_metrics(args: Arguments) -> None:
    """Stream trip events into the four daily results, publishing each day when it closes."""
    broker = _build_broker(args)
    options = (
        broker,
        broker,
        _build_stream_job(args),
        args.input_topic,
        _build_result_topics(args),
        args.grace,
        args.thousands_separator,
    )
    if args.follow:
        with LiveDailyMetrics(*options) as live_metrics:
            live_metrics.run()
    else:
        daily.daily_metrics(*options).awaitTermination()


def _partitioned_metrics(args: Arguments) -> None:
    """Stream the daily results with days that close separately in each partition of the date key."""
    broker = _build_broker(args)
    stream = PartitionedDailyMetrics(_build_namespace(args), args.date_partitions)
    options = (
        _build_stream_job(args),
        args.input_topic,
        _build_result_topics(args),
        args.thousands_separator,
    )
    stream.follow(broker, broker, *options).awaitTermination()


def _end_to_end(args: Arguments) -> None:
    """Ingest CSV files, stream them into the daily results, and show those."""
    broker = _build_broker(args)
    job = StreamJob(args.job or "daily-metrics", args.progress_dir)
    options = (
        args.topics,
        _build_result_topics(args),
        args.max_records,
        _build_csv_format(args),
    )
    _show(ingest_and_analyse(_spark(), args.input, broker, job, *options))


def _backfill(args: Arguments) -> None:
    """Recompute the daily results from the stored topic, late trips included."""
    broker = _build_broker(args)
    job = recompute.correct_late_days if args.late_days_only else recompute.backfill
    job(
        broker,
        broker,
        args.input_topic,
        _build_result_topics(args),
        args.thousands_separator,
    )


def _feed(args: Arguments) -> None:
    """Run one of the further streams that publish to a topic."""
    broker = _build_broker(args)
    common_args = (broker, broker, _build_stream_job(args, args.kind))
    topics = (args.input_topic, args.mirror_topic)
    window_options = {"grace": args.grace, "input_topic": args.input_topic}
    match args.kind:
        case "day-totals":
            query = daily.publish_daily_totals(*common_args, **window_options)
        case "distinct-day-totals":
            query = daily.publish_distinct_daily_totals(
                *common_args, args.grace, topics
            )
        case "sliding-top-stations":
            query = activity.publish_sliding_top_stations(
                *common_args, **window_options
            )
        case "busy-spells":
            query = activity.publish_station_sessions(*common_args, **window_options)
        case "surges":
            if not args.archive:
                raise ValueError(
                    "Surges need --archive, to learn each station's usual level"
                )
            baseline = stations.compute_mean_daily_departures(
                parse_valid_trips(_read_parquet(args.archive))
            )
            query = daily.publish_station_surges(
                *common_args, baseline, **window_options
            )
        case _:
            query = mirror.start_mirror_check(
                *common_args,
                input_topic=args.input_topic,
                mirror_topic=args.mirror_topic,
            )
    query.awaitTermination()


def _live_table(args: Arguments) -> None:
    """Keep a table current from the input topic."""
    table = _LIVE_TABLES[args.kind](_build_namespace(args))
    table.follow(
        _build_broker(args), _build_stream_job(args, args.kind), args.input_topic
    ).awaitTermination()
    _show(table.scan())


def _trip_table(args: Arguments) -> None:
    """Load CSV files into the trips table, merge them by trip id, or refresh the daily results table."""
    files = replace(TABLE_CSV_FORMAT, multi_line=args.multi_line).read(
        _spark(), args.input
    )
    namespace = _build_namespace(args)
    match args.action:
        case "load":
            table = LoadedTrips(namespace)
            table.load(files)
        case "merge":
            table = CurrentTrips(namespace)
            # Only seed an empty table: merging the archive again would overwrite later corrections.
            if args.archive and table.table.create().scan().isEmpty():
                table.merge(_read_parquet(args.archive), source="archive")
            table.merge_csv(files)
        case _:
            table = DailyResultsTable(namespace)
            if args.archive:
                table.load_archive(_read_parquet(args.archive))
            table.refresh(files)
    _show(table.scan())


def _compact(args: Arguments) -> None:
    """Merge the small files that repeated writes leave in each day of a trips table."""
    _TRIP_TABLES[args.kind](_build_namespace(args)).compact(args.max_rows_per_file)


def _customers(args: Arguments) -> None:
    """Rebuild the customers table, append to it or merge updates into it, and show it."""
    customers = CustomersTable(_build_namespace(args), args.table)
    action = {
        "rebuild": customers.rebuild,
        "append": customers.append,
        "merge": customers.merge,
    }[args.action]
    action(_read_parquet(args.input))
    _show(customers.scan())


def _topic(args: Arguments) -> None:
    """Show the messages of a topic."""
    _show(_build_broker(args).read(args.name).select("key", "value"), args.rows)


def _query(args: Arguments) -> None:
    """Run a named query on a data folder."""
    result = get_named_queries()[args.name](_spark(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result, args.rows)


def _queries(args: Arguments) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spokeline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Arguments], None], *option_sets: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_sets:
            add_options(subparser)
        return subparser

    add_command(
        "ingest",
        _ingest,
        _add_broker_options,
        _add_event_options,
        _add_max_records_option,
    )
    add_command(
        "watch",
        _watch,
        _add_broker_options,
        _add_event_options,
        _add_job_options,
        _add_follow_option,
    )
    add_command(
        "end-to-end",
        _end_to_end,
        _add_broker_options,
        _add_event_options,
        _add_max_records_option,
        _add_job_options,
        _add_result_options,
    )
    streaming_options = (
        _add_broker_options,
        _add_job_options,
        _add_follow_option,
        _add_input_topic_option,
    )
    add_command(
        "daily-metrics",
        _daily_metrics,
        *streaming_options,
        _add_grace_option,
        _add_result_options,
        _add_separator_option,
    )

    result_options = _add_result_options, _add_separator_option
    subparser = add_command(
        "partitioned-metrics",
        _partitioned_metrics,
        *streaming_options,
        *result_options,
        _add_namespace_options,
    )
    subparser.add_argument("--date-partitions", type=int, default=DATE_PARTITIONS)

    subparser = add_command(
        "backfill",
        _backfill,
        _add_broker_options,
        _add_input_topic_option,
        _add_result_options,
        _add_separator_option,
    )
    subparser.add_argument(
        "--late-days-only",
        action="store_true",
        help="publish only the days that had late trips",
    )

    subparser = add_command(
        "feed", _feed, *streaming_options, _add_grace_option, _add_archive_option
    )
    subparser.add_argument("kind", choices=_FEEDS)
    subparser.add_argument("--mirror-topic", default=MIRROR_TOPIC)

    subparser = add_command(
        "live-table", _live_table, *streaming_options, _add_namespace_options
    )
    subparser.add_argument("kind", choices=_LIVE_TABLES)

    subparser = add_command(
        "trip-table",
        _trip_table,
        _add_namespace_options,
        _add_archive_option,
        _add_multi_line_option,
    )
    subparser.add_argument("action", choices=("load", "merge", "refresh-daily"))
    subparser.add_argument(
        "input", help="a CSV file, a folder of CSV files, or a .parquet table of lines"
    )

    subparser = add_command("compact", _compact, _add_namespace_options)
    subparser.add_argument(
        "kind",
        choices=_TRIP_TABLES,
        help="the table of `live-table trips`, or of `trip-table`",
    )
    subparser.add_argument("--max-rows-per-file", type=int, default=1_000_000)

    subparser = add_command("customers", _customers, _add_namespace_options)
    subparser.add_argument("action", choices=("rebuild", "append", "merge"))
    subparser.add_argument("input", help="customer rows as Parquet")
    subparser.add_argument("--table", default="customers")

    subparser = add_command("topic", _topic, _add_broker_options, _add_rows_option)
    subparser.add_argument("name")

    subparser = add_command("query", _query, _add_rows_option)
    subparser.add_argument(
        "name",
        choices=get_named_queries(),
        metavar="NAME",
        help="see the command `queries`",
    )
    subparser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    subparser.add_argument("--output", help="a new folder for the result as Parquet")

    add_command("queries", _queries)
    return parser


def _add_broker_options(parser: argparse.ArgumentParser) -> None:
    broker_group = parser.add_mutually_exclusive_group(required=True)
    broker_group.add_argument(
        "--topics-dir", help="a shared folder that holds the topics"
    )
    broker_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    parser.add_argument(
        "--kafka-partitions",
        type=int,
        help="the topics' partitions, to send events to each in order",
    )
    parser.set_defaults(batch_bytes=None, batch_messages=None)


def _add_event_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("input", help="the CSV input")
    parser.add_argument(
        "--topics",
        nargs="+",
        default=EVENT_TOPICS,
        help="the topics that receive every event",
    )
    parser.add_argument(
        "--pieces",
        action="store_true",
        help="each subfolder is one file in pieces, with one header",
    )
    _add_multi_line_option(parser)


def _add_job_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--job", help="the name under which progress is saved")
    parser.add_argument(
        "--progress-dir",
        help="where progress is saved; by default in spark.checkpoint.dir",
    )


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    for result, topic in RESULT_TOPICS._asdict().items():
        parser.add_argument(
            f"--{result.replace('_', '-')}-topic", default=topic, metavar="TOPIC"
        )


def _add_namespace_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--namespace", default="db", help="optionally with its catalog, as in lake.db"
    )
    parser.add_argument("--table-format", default="parquet")
    parser.add_argument("--location", help="where a new namespace keeps its tables")


def _add_follow_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--follow",
        action="store_true",
        help=f"keep running, with a batch every {SAVE_INTERVAL}",
    )
    parser.add_argument(
        "--batch-bytes",
        type=int,
        help="work off a backlog of files in batches of about this size",
    )
    parser.add_argument(
        "--batch-messages",
        type=int,
        help="work off a backlog in Kafka in batches of this size",
    )


def _add_max_records_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--max-records",
        type=int,
        default=0,
        help="stop after this many records; 0 means all",
    )


def _add_multi_line_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--multi-line", action="store_true", help="quoted cells may hold line breaks"
    )


def _add_input_topic_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--input-topic", default=INPUT_TOPIC)


def _add_grace_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--grace",
        default=NO_GRACE,
        help="how long a window waits for late trips, as in '2 hours'",
    )


def _add_separator_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--thousands-separator",
        default="",
        help="read 1,234.0 as a duration instead of as 0",
    )


def _add_archive_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--archive", help="the archive of raw trip records, as Parquet")


def _add_rows_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")


def _spark() -> SparkSession:
    return build_session()


def _build_broker(args: Arguments) -> Broker:
    if args.kafka:
        return KafkaBroker(
            _spark(),
            args.kafka,
            partitions=args.kafka_partitions,
            batch_messages=args.batch_messages,
        )
    return FolderBroker(_spark(), args.topics_dir, args.batch_bytes)


def _build_csv_format(args: Arguments) -> CsvFormat:
    return CsvFormat(args.multi_line, name_of_pieces if args.pieces else relative_name)


def _build_stream_job(args: Arguments, default_name: str | None = None) -> StreamJob:
    name = args.job or default_name or args.command
    return StreamJob(name, args.progress_dir, SAVE_INTERVAL if args.follow else None)


def _build_result_topics(args: Arguments) -> ResultTopics:
    return ResultTopics(
        *(getattr(args, f"{result}_topic") for result in ResultTopics._fields)
    )


def _build_namespace(args: Arguments) -> Namespace:
    return Namespace(_spark(), args.namespace, args.table_format, args.location)


def _read_parquet(path: str) -> DataFrame:
    return _spark().read.parquet(Folder(_spark(), path).require().path)


def _show(df: DataFrame, num_rows: int = 20) -> None:
    df.show(num_rows, truncate=False)
