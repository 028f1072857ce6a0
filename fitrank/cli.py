"""Command-line interface with one subcommand per job. A handler's docstring is its help text."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from fitrank import queries
from fitrank.jobs import load, match, publish, signatures, validate
from fitrank.operators.minhash import MinHash
from fitrank.plans.documents import ALL_EXTENSIONS
from fitrank.plans.export import BATCH_SIZE, PAUSE_SECONDS
from fitrank.plans.matching import Requirement
from fitrank.plans.scoring import MatchRules
from fitrank.schemas import (
    JSON_REQUEST_SCHEMA,
    OPPORTUNITY_SCHEMA,
    STUDENT_SCHEMA,
    UPLOAD_SCHEMA,
)
from fitrank.session import build_session
from fitrank.sources.export import read_export
from fitrank.sources.folders import read_parquet
from fitrank.sources.store import ParquetStore, open_store
from fitrank.sources.topic import STARTING_POSITIONS, Topic, open_topic
from fitrank.streaming import ingest, matching, monitors

Args = argparse.Namespace

# `add_argument` keyword arguments for each option. Options without a default are required.
OPTIONS = {
    "export": {"help": "CSV file or folder of the CV export"},
    "mark": {"help": "folder in which the publisher saves the last id sent"},
    "topic": {"help": "folder of messages, or kafka://host:port/name"},
    "store": {
        "help": "folder of the student store, or mongodb://host/database.collection"
    },
    "students": {"help": "Parquet table of students"},
    "opportunities": {"help": "Parquet table of opportunities"},
    "requests": {"help": "Parquet table of JSON requests"},
    "uploads": {"help": "Parquet table of uploads"},
    "data": {"help": "folder that holds the tables, each as <table>.parquet"},
    "name": {
        "choices": sorted(queries.get_queries()),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    "output": {"help": "folder for the results"},
    "changes": {"help": "folder for the changes to the shortlists"},
    "progress": {"help": "folder in which the job saves its position"},
    "index": {
        "default": None,
        "help": "folder of a saved index, to search or to keep current",
    },
    "batch_size": {
        "default": BATCH_SIZE,
        "type": int,
        "help": "messages per published batch",
    },
    "pause": {
        "default": PAUSE_SECONDS,
        "type": float,
        "help": "seconds between two batches",
    },
    "start": {
        "default": STARTING_POSITIONS[0],
        "choices": STARTING_POSITIONS,
        "help": "where a new consumer begins",
    },
    "every": {
        "default": None,
        "help": "keep running, with a batch every e.g. '20 seconds'",
    },
    "batch_limit": {
        "default": None,
        "type": int,
        "help": "most files or Kafka records per batch",
    },
    "loose_files": {
        "default": False,
        "action": "store_true",
        "help": "--uploads holds bare files",
    },
    "single_lines": {
        "default": False,
        "action": "store_true",
        "help": "no cell of the export has a line break, so all cores can share one file",
    },
    "skills": {"default": (), "nargs": "*"},
    "courses": {"default": (), "nargs": "*"},
    "major": {"default": None},
    "training": {"default": None, "type": int},
    "min_gpa": {"default": None, "type": float},
    "studying_hours": {"default": None, "type": int},
    "min_similarity": {"default": MatchRules.min_similarity, "type": float},
    "min_match_ratio": {"default": MatchRules.min_match_ratio, "type": float},
    "candidate_limit": {"default": MatchRules.candidate_limit, "type": int},
    "shortlist_size": {"default": MatchRules.shortlist_size, "type": int},
    "similarity_weight_pct": {"default": MatchRules.similarity_weight_pct, "type": int},
    "hash_tables": {
        "default": None,
        "type": int,
        "help": "min-hash tables; exact search if none",
    },
}

RULE_OPTIONS = [field.name for field in fields(MatchRules)]
REQUIREMENT_OPTIONS = [field.name for field in fields(Requirement)]
STREAM_OPTIONS = ["topic", "progress", "every", "batch_limit"]
REQUEST_OPTIONS = ["requests", "uploads", "store", "output"]

COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable:
    def register(handler: Callable) -> Callable:
        COMMANDS[name] = handler, list(dict.fromkeys(options))
        return handler

    return register


def _build_match_rules(args: Args) -> MatchRules:
    return MatchRules(**{name: getattr(args, name) for name in RULE_OPTIONS})


def _open_topic(spark: SparkSession, args: Args) -> Topic:
    return open_topic(spark, args.topic, getattr(args, "batch_limit", None))


@command("publish", "export", "mark", "topic", "batch_size", "pause", "single_lines")
def _publish(spark: SparkSession, args: Args) -> None:
    """Publish the export rows above the saved watermark."""
    batch_options = {"batch_size": args.batch_size, "pause_seconds": args.pause}
    locations = args.export, args.mark, _open_topic(spark, args)
    publish.publish_export(
        spark, *locations, **batch_options, single_lines=args.single_lines
    )


@command("ingest", *STREAM_OPTIONS, "store", "index", "start")
def _ingest(spark: SparkSession, args: Args) -> StreamingQuery:
    """Upsert profiles from the topic into the store, and into its index if one is given."""
    locations = _open_topic(spark, args), open_store(spark, args.store), args.progress
    index = args.index and signatures.SavedIndex.create(spark, args.index, MinHash())
    return ingest.ingest_profiles(
        *locations, index=index, begin=args.start, every=args.every
    )


@command("load", "export", "topic", "store", "progress", "single_lines")
def _load(spark: SparkSession, args: Args) -> None:
    """Publish the export's new rows without pauses, and ingest them."""
    locations = args.export, _open_topic(spark, args), args.store, args.progress
    load.load_export(spark, *locations, single_lines=args.single_lines)


@command(
    "run",
    "export",
    "topic",
    "store",
    "opportunities",
    "output",
    "progress",
    "single_lines",
    *RULE_OPTIONS
)
def _run(spark: SparkSession, args: Args) -> None:
    """Run the pipeline end to end: publish, ingest and shortlist."""
    locations = (
        _open_topic(spark, args),
        args.store,
        args.opportunities,
        args.output,
        args.progress,
    )
    load.load_and_shortlist(
        spark, args.export, *locations, _build_match_rules(args), args.single_lines
    )


@command("seed-store", "students", "store")
def _seed_store(spark: SparkSession, args: Args) -> None:
    """Initialize a store from a table of students."""
    ParquetStore(spark, args.store).load(
        read_parquet(spark, args.students, STUDENT_SCHEMA)
    )


@command("merge", "topic", "store", "output")
def _merge(spark: SparkSession, args: Args) -> None:
    """Merge the whole topic into the store in one batch, and write a per-student merge report."""
    report_df = load.merge_backlog(
        _open_topic(spark, args), ParquetStore(spark, args.store)
    )
    report_df.write.parquet(args.output)


@command("compact-store", "store")
def _compact_store(spark: SparkSession, args: Args) -> None:
    """Compact the store, and print the superseded directories that can be archived."""
    store = ParquetStore(spark, args.store)
    store.compact()
    print("\n".join(store.superseded()))


@command("check-export", "export", "output", "single_lines")
def _check_export(spark: SparkSession, args: Args) -> None:
    """Quarantine the export's invalid values, and print their count per column."""
    validate.validate_export(
        read_export(spark, args.export, args.single_lines), args.output
    ).show()


@command("check-requests", "requests", "output")
def _check_requests(spark: SparkSession, args: Args) -> None:
    """Validate JSON requests and split them into accepted and rejected."""
    validate.validate_requests(
        read_parquet(spark, args.requests, JSON_REQUEST_SCHEMA), args.output
    )


@command("check-uploads", "uploads", "output")
def _check_uploads(spark: SparkSession, args: Args) -> None:
    """Validate uploads and split them into accepted and rejected."""
    validate.validate_uploads(
        read_parquet(spark, args.uploads, UPLOAD_SCHEMA), args.output, ALL_EXTENSIONS
    )


@command("index", "store", "output", "hash_tables")
def _index(spark: SparkSession, args: Args) -> None:
    """Build or update the index of student MinHash signatures used for matching."""
    minhash = MinHash(args.hash_tables or MinHash.tables)
    signatures.save_index(open_store(spark, args.store), args.output, minhash)


@command("match", "store", "opportunities", "output", "index", *RULE_OPTIONS)
def _match(spark: SparkSession, args: Args) -> None:
    """Shortlist the best students for every opportunity."""
    locations = args.store, args.opportunities, args.output
    match.shortlist_opportunities(
        spark, *locations, _build_match_rules(args), args.index
    )


@command(
    "refresh", "store", "opportunities", "output", "changes", "index", *RULE_OPTIONS
)
def _refresh(spark: SparkSession, args: Args) -> None:
    """Recompute the saved shortlists, and write the additions, removals and rank changes."""
    locations = args.store, args.opportunities, args.output
    changes_df = match.refresh_shortlists(
        spark, *locations, _build_match_rules(args), args.index
    )
    changes_df.write.parquet(args.changes)


@command("match-one", "store", "index", *REQUIREMENT_OPTIONS, *RULE_OPTIONS)
def _match_one(spark: SparkSession, args: Args) -> None:
    """Print the best students for one requirement as JSON Lines."""
    try:
        requirement = Requirement(
            **{name: getattr(args, name) for name in REQUIREMENT_OPTIONS}
        )
    except ValueError as error:
        raise SystemExit(str(error)) from None
    matches_df = match.answer_requirement(
        spark, args.store, requirement, _build_match_rules(args), args.index
    )
    for line in matches_df.orderBy("match_rank").toJSON().collect():
        print(line)


@command("answer-requests", "requests", "store", "output", "index", *RULE_OPTIONS)
def _answer_requests(spark: SparkSession, args: Args) -> None:
    """Match a table of JSON requests against the store, and write the responses."""
    locations = args.requests, args.store, args.output
    match.answer_json_requests(spark, *locations, _build_match_rules(args), args.index)


@command(
    "answer-uploads",
    "uploads",
    "store",
    "output",
    "index",
    "loose_files",
    *RULE_OPTIONS
)
def _answer_uploads(spark: SparkSession, args: Args) -> None:
    """Match uploaded .json, .txt, .docx, .pdf and .doc files, and write the responses."""
    read_options = {"endings": ALL_EXTENSIONS, "loose_files": args.loose_files}
    locations = args.uploads, args.store, args.output
    match.answer_uploads(
        spark, *locations, _build_match_rules(args), args.index, **read_options
    )


@command("live-answers", *REQUEST_OPTIONS, "progress", "every", "index", *RULE_OPTIONS)
def _live_answers(spark: SparkSession, args: Args) -> StreamingQuery:
    """Respond once to each incoming JSON request and upload, using the latest store state."""
    matcher = match.open_refreshing_matcher(
        spark, args.store, _build_match_rules(args), args.index
    )
    locations = args.requests, args.uploads, args.output, args.progress
    return matching.answer_requests(
        matcher, *locations, endings=ALL_EXTENSIONS, every=args.every
    )


@command("serve", *STREAM_OPTIONS, *REQUEST_OPTIONS, *RULE_OPTIONS)
def _serve(spark: SparkSession, args: Args) -> StreamingQuery:
    """Ingest profiles, and respond to requests and uploads using the latest store state."""
    inputs = (
        _open_topic(spark, args),
        args.requests,
        args.uploads,
        ParquetStore(spark, args.store),
    )
    options = {
        "rules": _build_match_rules(args),
        "endings": ALL_EXTENSIONS,
        "every": args.every,
    }
    return matching.serve(*inputs, args.output, args.progress, **options)


@command(
    "live-shortlists",
    *STREAM_OPTIONS,
    "opportunities",
    "store",
    "output",
    *RULE_OPTIONS
)
def _live_shortlists(spark: SparkSession, args: Args) -> StreamingQuery:
    """Ingest profiles, and keep every opportunity's shortlist up to date."""
    inputs = (
        _open_topic(spark, args),
        args.opportunities,
        ParquetStore(spark, args.store),
    )
    return matching.keep_shortlists_current(
        *inputs,
        args.output,
        args.progress,
        rules=_build_match_rules(args),
        every=args.every
    )


@command("alerts", *STREAM_OPTIONS, "opportunities", "output", *RULE_OPTIONS)
def _alerts(spark: SparkSession, args: Args) -> StreamingQuery:
    """Alert once when an incoming profile matches a posted opportunity."""
    inputs = _open_topic(spark, args), read_parquet(
        spark, args.opportunities, OPPORTUNITY_SCHEMA
    )
    return matching.alert_on_profiles(
        *inputs,
        args.output,
        args.progress,
        rules=_build_match_rules(args),
        every=args.every
    )


def _register_consumer(name: str, job: Callable, from_store: bool = False) -> None:
    """Register a job that streams the topic into a table, optionally using the stored students."""

    def handler(spark: SparkSession, args: Args) -> StreamingQuery:
        student_args = [open_store(spark, args.store).students()] if from_store else []
        return job(
            _open_topic(spark, args),
            *student_args,
            args.output,
            args.progress,
            every=args.every
        )

    handler.__doc__ = job.__doc__.splitlines()[0]
    command(name, *STREAM_OPTIONS, *(["store"] if from_store else []), "output")(
        handler
    )


_register_consumer("typed-messages", ingest.append_typed_messages)
_register_consumer("dead-letters", ingest.keep_dead_letters)
_register_consumer("drop-resends", ingest.drop_resends)
_register_consumer("batch-log", monitors.audit_batches)
_register_consumer("hourly-traffic", monitors.track_hourly_traffic)
_register_consumer("stale-updates", monitors.flag_stale_updates, from_store=True)
_register_consumer("token-supply", monitors.track_token_supply, from_store=True)


@command("query", "name", "data", "output")
def _run_query(spark: SparkSession, args: Args) -> None:
    """Run a report or job on a directory of tables, and write its result as Parquet."""
    queries.get_queries()[args.name](spark, args.data).write.parquet(args.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fitrank", description="Match students to opportunities."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            flag = "--" + option.replace("_", "-")
            settings = OPTIONS[option]
            subparser.add_argument(flag, required="default" not in settings, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fitrank").setLevel(logging.INFO)
    streaming_query = args.run(SparkSession.getActiveSession() or build_session(), args)
    if streaming_query is not None:
        streaming_query.awaitTermination()
