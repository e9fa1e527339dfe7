"""Find the trending topics in a feed of event RSVPs."""

import argparse
import signal
import threading
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from groundswell.operators.log_ranking import rank_log
from groundswell.operators.ranking import top_n_rows
from groundswell.operators.saved import to_saved_state
from groundswell.plans.catalog import discover_jobs
from groundswell.plans.states import backfill_files
from groundswell.session import open_session
from groundswell.settings import PRODUCTION_CHANNELS, Counting, Settings
from groundswell.sinks.rankings import RankingFolderSink, RankingSink, print_ranking
from groundswell.sinks.service import HttpCache, RankingServiceSink
from groundswell.sinks.tables import read_latest_table, replace_table
from groundswell.sources.broker import Broker, create_broker
from groundswell.sources.heartbeat import with_heartbeat
from groundswell.sources.lines import stream_lines
from groundswell.sources.messages import decode_messages
from groundswell.sources.tables import BROKER_LOG, SAVED_STATES
from groundswell.storage.folders import Folder
from groundswell.streaming.job import AVAILABLE_NOW, Trigger
from groundswell.streaming.transport import start_relay
from groundswell.streaming.trending import (
    TrendingJob,
    WindowedTrendingJob,
    create_seed_topics,
)

_BROKERS_HELP = "Kafka servers as host:port,host:port, or the path of a folder that stands in for them"


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep showing the trending topics of some broker channels."""
    sinks: list[RankingSink] = [print_ranking]
    if args.publish:
        sinks.append(RankingFolderSink(Folder(spark, args.publish)))
    if args.push:
        sinks.append(RankingServiceSink(HttpCache(args.push)))
    job_type, seed = (
        (WindowedTrendingJob, create_seed_topics(spark))
        if args.windowed
        else (TrendingJob, None)
    )
    if args.seed:
        seed = read_latest_table(Folder(spark, args.seed), SAVED_STATES.schema)
    records = _connect_broker(args).subscribe(spark, args.group, args.channels)
    rsvps = decode_messages(records if args.catch_up else with_heartbeat(records))
    predecessor = Folder(spark, args.take_over) if args.take_over else None
    job = job_type(
        Folder(spark, args.checkpoint),
        args.settings,
        sinks,
        seed,
        1000 * args.every,
        predecessor,
    )
    _await_termination(job.start(rsvps, _build_trigger(args)))
    if args.catch_up:
        job.publish_now()


def relay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the lines of JSON-lines files to a broker channel as the files land."""
    lines = stream_lines(spark, args.files)
    checkpoint = Folder(spark, args.checkpoint)
    _await_termination(
        start_relay(
            lines, _connect_broker(args), args.channel, checkpoint, _build_trigger(args)
        )
    )


def rank(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank the topics of a stored broker log once."""
    listed = rank_log(
        BROKER_LOG.read(spark, args.data_dir),
        args.channels,
        args.settings,
        args.as_of,
        args.counting,
    )
    listed.show(args.top_n, truncate=False)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild topic state from JSON-lines files, for a watch to start from."""
    scores = backfill_files(spark, args.files, args.as_of, args.output, args.settings)
    top_n_rows(scores, args.top_n).show(args.top_n, truncate=False)


def save(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the latest topic state of a watch, running or not, for another to start from."""
    topics = TrendingJob(Folder(spark, args.checkpoint)).topics()
    stored = replace_table(
        to_saved_state(topics, args.run_id), Folder(spark, args.output)
    )
    print(f"saved {stored.count()} topics")


def handover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the whole state of a watch, with its clock and recent RSVPs, for another to take over exactly."""
    job = TrendingJob(Folder(spark, args.checkpoint), args.settings)
    stored = job.hand_over(Folder(spark, args.output), args.run_id)
    print(f"saved {stored.count()} topics")


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job over a data folder, and show or store its result."""
    result = discover_jobs()[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "top_n" in args:
        try:
            args.settings = args.read_settings(args.top_n, args.last_days, args.decay)
        except ValueError as error:
            parser.error(str(error))
    spark = open_session()
    spark.sparkContext.setLogLevel(args.log_level)
    args.command(spark, args)


def _await_termination(query: StreamingQuery) -> None:
    """Wait until a stream ends or fails. Ctrl-C stops it between two batches, and a second one at once."""
    interrupted = threading.Event()

    def interrupt(*_: object) -> None:
        interrupted.set()
        signal.signal(signal.SIGINT, signal.SIG_DFL)

    usual_handler = signal.signal(signal.SIGINT, interrupt)
    try:
        while not query.awaitTermination(1):
            if interrupted.is_set() and not query.status["isTriggerActive"]:
                query.stop()
    finally:
        signal.signal(signal.SIGINT, usual_handler)


def _connect_broker(args: argparse.Namespace) -> Broker:
    return create_broker(args.brokers, **dict(args.kafka))


def _build_trigger(args: argparse.Namespace) -> Trigger:
    return (
        AVAILABLE_NOW if args.catch_up else {"processingTime": f"{args.every} seconds"}
    )


def _build_ranking_parser(lenient: bool) -> argparse.ArgumentParser:
    """A lenient command takes the default for a number that it cannot read, so that a typo stops no deployment."""
    options = argparse.ArgumentParser(add_help=False)
    options.set_defaults(read_settings=Settings.from_text if lenient else Settings)
    for name, default, purpose in (
        ("--top-n", Settings.top_n, "length of the list"),
        ("--last-days", Settings.last_days, "days of history that count"),
        ("--decay", Settings.decay, "how fast hours lose weight; 0 for none"),
    ):
        options.add_argument(
            name,
            type=str if lenient else type(default),
            default=str(default),
            help=purpose,
        )
    return options


def _build_parser() -> argparse.ArgumentParser:
    ranking = _build_ranking_parser(lenient=False)
    lenient = _build_ranking_parser(lenient=True)
    streaming = argparse.ArgumentParser(add_help=False)
    streaming.add_argument(
        "--checkpoint",
        required=True,
        help="shared folder from which a restart continues",
    )
    streaming.add_argument(
        "--every",
        type=int,
        default=60,
        help="seconds between micro-batches and between lists",
    )
    streaming.add_argument(
        "--catch-up",
        action="store_true",
        help="process what is there, by its own clock, and stop",
    )
    streaming.add_argument(
        "--kafka",
        nargs=2,
        action="append",
        default=[],
        metavar=("OPTION", "VALUE"),
        help="for the Kafka connector",
    )

    parser = argparse.ArgumentParser(prog="groundswell", description=__doc__)
    parser.add_argument(
        "--log-level", default="WARN", choices=["DEBUG", "INFO", "WARN", "ERROR"]
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command, *parents: argparse.ArgumentParser, **positional: str
    ) -> argparse.ArgumentParser:
        purpose = command.__doc__
        added = commands.add_parser(
            command.__name__, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(command=command)
        for name, text in positional.items():
            added.add_argument(name, help=text)
        return added

    options = add(
        watch,
        lenient,
        streaming,
        brokers=_BROKERS_HELP,
        group="consumer group",
        channels="comma-separated",
    )
    options.add_argument(
        "--windowed",
        action="store_true",
        help="count first topics once per sliding window",
    )
    options.add_argument("--seed", help="folder of saved states to start from")
    options.add_argument("--take-over", help="folder that the handover command wrote")
    options.add_argument("--publish", help="folder that keeps every ranking")
    options.add_argument("--push", help="URL of a service that is sent every ranking")

    add(
        relay,
        streaming,
        files="folder in which the files land",
        brokers=_BROKERS_HELP,
        channel="where to publish",
    )

    options = add(rank, ranking, data_dir="folder that holds rsvp_messages.parquet")
    options.add_argument(
        "--channels", default=PRODUCTION_CHANNELS, help="comma-separated"
    )
    options.add_argument(
        "--as-of", type=int, help="epoch milliseconds; by default the last arrival"
    )
    options.add_argument(
        "--counting", choices=Counting, type=Counting, default=Counting.EVERY_TOPIC
    )

    options = add(
        backfill, ranking, files="file, folder or glob", output="folder for the state"
    )
    options.add_argument("--as-of", type=int, required=True, help="epoch milliseconds")

    folders = {
        "checkpoint": "checkpoint folder of the watch",
        "output": "folder for the state",
    }
    for options in (add(save, **folders), add(handover, ranking, **folders)):
        options.add_argument(
            "--run-id", type=int, default=0, help="number that marks the saved rows"
        )

    jobs = discover_jobs()
    options = add(run)
    options.add_argument(
        "job", choices=sorted(jobs), metavar="job", help="one of those listed below"
    )
    options.add_argument("data_dir", help="folder that holds the tables")
    options.add_argument("--output", help="new folder for the result, as Parquet")
    options.formatter_class = argparse.RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name}: {jobs[name].__doc__.splitlines()[0]}" for name in sorted(jobs)
    )
    return parser
