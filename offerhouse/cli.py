"""Load, build, check and query a job-offer warehouse."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from offerhouse.catalog import QUERIES
from offerhouse.history import upkeep
from offerhouse.history.current import merge_current_offers
from offerhouse.ingest.landed import CLOSED_RUNS_PER_LOAD, load_landed_runs, run_ledger
from offerhouse.ingest.listing import EmptyBatchError, get_fetch_window, load_listing
from offerhouse.ingest.postal import POSTAL_CODES, load_postal_file
from offerhouse.models.staging import staged_postal_codes
from offerhouse.plans.catalogue import describe_columns, describe_models
from offerhouse.plans.lock import AlreadyRunning
from offerhouse.plans.refresh import Warehouse, refresh
from offerhouse.plans.target import publish, verdict_on
from offerhouse.quality.checks import ERROR, Check, ChecksFailedError, with_severity
from offerhouse.quality.settings import InvalidSettingsError, build_checks_from_settings
from offerhouse.session import create_session
from offerhouse.sources.evolution import SchemaConflictError
from offerhouse.sources.files import HadoopPath, UnsafeFileSystemError
from offerhouse.sources.landing import Landing
from offerhouse.sources.layout import (
    CURRENT,
    DEV,
    LIVE_OFFERS,
    LIVE_REGION_COUNTS,
    PROD,
    RUN_PROGRESS,
    TARGETS,
)
from offerhouse.sources.retention import find_expired_dirs
from offerhouse.sources.schemas import LISTED_OFFER
from offerhouse.sources.store import (
    ConcurrentUpdateError,
    TableNotFoundError,
    TableStore,
)
from offerhouse.streaming.offers import LiveOffers, LiveRegionCounts
from offerhouse.streaming.pages import PAGES_PER_BATCH, ingest_pages
from offerhouse.streaming.runs import RunProgress

log = logging.getLogger(__name__)

# These errors are logged on one line, and the job exits with status 1.
_EXPECTED_ERRORS = (
    AlreadyRunning,
    InvalidSettingsError,
    ChecksFailedError,
    ConcurrentUpdateError,
    EmptyBatchError,
    FileNotFoundError,
    TableNotFoundError,
    SchemaConflictError,
    UnsafeFileSystemError,
)
_MAX_DISPLAY_ROWS = 50

_OPTIONS = {
    "--warehouse": {"required": True, "help": "the warehouse's folder"},
    "--landing": {"required": True, "help": "the folder that the fetcher writes to"},
    "--postal-file": {"required": True, "help": "the semicolon-separated postal file"},
    "--offers": {"required": True, "help": "Parquet files of raw offers"},
    "--data": {"required": True, "help": "a folder with an export of the raw tables"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the job's clock; by default now",
    },
    "--created-before": {"required": True, "type": datetime.fromisoformat},
    "--max-failure-ratio": {
        "type": float,
        "default": 0.0,
        "help": "share of failed departments",
    },
    "--keep-commits": {
        "type": int,
        "default": 4,
        "help": "a refresh makes two in each target",
    },
    "--target": {"choices": TARGETS, "default": DEV},
    "--strict": {"action": "store_true", "help": "give every check severity error"},
    "--checks": {"help": "a JSON file of further checks and severities"},
    "--rescan": {
        "action": "store_true",
        "help": "look for late pages in all closed runs",
    },
    "--pages-per-batch": {
        "type": int,
        "default": PAGES_PER_BATCH,
        "help": "pages in one commit",
    },
    "--output": {
        "help": "write the result to this new folder as Parquet instead of showing it"
    },
    "--set": {"action": "append", "default": [], "metavar": "PARAMETER=VALUE"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "see the command list"},
    "statement": {},
}

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _resolve_as_of(args: Arguments) -> datetime:
    return args.as_of or datetime.now(UTC)


def _get_checks(spark: SparkSession, args: Arguments) -> Sequence[Check]:
    settings = (
        json.loads(HadoopPath(spark, args.checks).read_text()) if args.checks else {}
    )
    checks = build_checks_from_settings(settings)
    return with_severity(checks, ERROR) if args.strict else checks


def _write_or_show(result: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_checks(report: DataFrame) -> None:
    report.orderBy("check_no").show(report.count(), truncate=False)


@_register_command(
    "refresh",
    "--warehouse",
    "--landing",
    "--postal-file",
    "--as-of",
    "--checks",
    "--strict",
)
def _refresh(spark: SparkSession, args: Arguments) -> None:
    """run the daily job: load, then build and check dev, then build and check prod"""
    paths = (args.landing, args.postal_file, args.warehouse)
    for target, report in refresh(
        spark, *paths, _resolve_as_of(args), _get_checks(spark, args)
    ).items():
        _show_checks(report.selectExpr(f"'{target}' AS target", "*"))


@_register_command(
    "ingest", "--warehouse", "--landing", "--max-failure-ratio", "--rescan", "--output"
)
def _ingest(spark: SparkSession, args: Arguments) -> None:
    """append landed runs that pass the quality gate and report each run's status"""
    landing = Landing(spark, args.landing)
    history = Warehouse(spark, args.warehouse).history
    previous_commit_no = history.snapshot().commit_no
    state = load_landed_runs(
        landing,
        history,
        max_failure_ratio=args.max_failure_ratio,
        closed_runs=None if args.rescan else CLOSED_RUNS_PER_LOAD,
    )
    _write_or_show(
        run_ledger(state, previous_commit_no).orderBy("run_id", ascending=False),
        args.output,
    )


@_register_command("next-window", "--warehouse", "--as-of")
def _next_window(spark: SparkSession, args: Arguments) -> None:
    """print the creation time window for the next fetch as JSON"""
    window = get_fetch_window(
        Warehouse(spark, args.warehouse).history.snapshot(), _resolve_as_of(args)
    )
    print(json.dumps(window.drop("mark").first().asDict()))


@_register_command("stream-pages", "--warehouse", "--landing", "--pages-per-batch")
def _stream_pages(spark: SparkSession, args: Arguments) -> None:
    """append pages landed since the stream last ran, without a quality gate"""
    history = Warehouse(spark, args.warehouse).history
    ingest_pages(Landing(spark, args.landing), history, args.pages_per_batch)


@_register_command("stream-runs", "--warehouse", "--landing", "--output")
def _stream_runs(spark: SparkSession, args: Arguments) -> None:
    """ingest new fetch reports and show the status of the latest runs"""
    landing = Landing(spark, args.landing)
    progress = RunProgress(spark, f"{args.warehouse}/{RUN_PROGRESS}")
    progress.follow(landing.manifest_stream(), landing.departments())
    _write_or_show(
        progress.current().orderBy("last_report_at", ascending=False), args.output
    )


@_register_command("stream-offers", "--warehouse", "--offers", "--output")
def _stream_offers(spark: SparkSession, args: Arguments) -> None:
    """update the live offers and regional counts from new files in a directory"""
    offer_stream = spark.readStream.schema(LISTED_OFFER).parquet(args.offers)
    postal_codes = staged_postal_codes(
        Warehouse(spark, args.warehouse).postal.read(POSTAL_CODES)
    )
    LiveOffers(spark, f"{args.warehouse}/{LIVE_OFFERS}").follow(offer_stream)
    counts = LiveRegionCounts(spark, f"{args.warehouse}/{LIVE_REGION_COUNTS}")
    counts.follow(offer_stream, postal_codes)
    _write_or_show(
        counts.current().orderBy("offer_date", "n_offers", ascending=False), args.output
    )


@_register_command("load-listing", "--warehouse", "--offers", "--as-of")
def _load_listing(spark: SparkSession, args: Arguments) -> None:
    """append listed offers created since the latest stored offer"""
    history = Warehouse(spark, args.warehouse).history
    load = load_listing(spark.read.parquet(args.offers), history, _resolve_as_of(args))
    log.info(
        "appended %d rows created since %s", load.stored_rows.count(), load.window.start
    )


@_register_command("import-history", "--warehouse", "--offers")
def _import_history(spark: SparkSession, args: Arguments) -> None:
    """append an existing history export unchanged"""
    Warehouse(spark, args.warehouse).history.append(spark.read.parquet(args.offers))


@_register_command("load-postal", "--warehouse", "--postal-file")
def _load_postal(spark: SparkSession, args: Arguments) -> None:
    """overwrite the postal code lookup table"""
    load_postal_file(args.postal_file, Warehouse(spark, args.warehouse).postal)


@_register_command("build", "--warehouse", "--target", "--as-of")
def _build(spark: SparkSession, args: Arguments) -> None:
    """rebuild a target's models from the stored history and lookup table"""
    target = Warehouse(spark, args.warehouse).build(
        args.target, _resolve_as_of(args), force=True
    )
    _write_or_show(describe_models(target.models()))


@_register_command("describe", "--warehouse", "--target", "--output")
def _describe(spark: SparkSession, args: Arguments) -> None:
    """list every column of a target's models with its type, checks and description"""
    snapshot = Warehouse(spark, args.warehouse).targets[args.target].snapshot()
    _write_or_show(describe_columns(snapshot), args.output)


@_register_command("check", "--warehouse", "--target", "--checks", "--strict")
def _check(spark: SparkSession, args: Arguments) -> None:
    """run the configured data quality checks on a target"""
    target = Warehouse(spark, args.warehouse).targets[args.target]
    check_result = verdict_on(target.check(_get_checks(spark, args)))
    _show_checks(check_result.report)
    check_result.enforce()


@_register_command("publish", "--warehouse", "--checks", "--strict")
def _publish(spark: SparkSession, args: Arguments) -> None:
    """validate the dev build and promote it to prod unless a blocking check fails"""
    targets = Warehouse(spark, args.warehouse).targets
    check_result = publish(targets[DEV], targets[PROD], _get_checks(spark, args))
    _show_checks(check_result.report)
    check_result.enforce()


@_register_command("update-metric", "--warehouse", "--as-of", "--output")
def _update_metric(spark: SparkSession, args: Arguments) -> None:
    """merge new loads into the daily metric without a rebuild and list the changed cells"""
    _write_or_show(
        Warehouse(spark, args.warehouse).update_metric(_resolve_as_of(args)),
        args.output,
    )


@_register_command("merge-listing", "--warehouse", "--offers")
def _merge_listing(spark: SparkSession, args: Arguments) -> None:
    """merge a listing into the current offers table and count offers by merge action"""
    store = TableStore(spark, f"{args.warehouse}/{CURRENT}")
    _write_or_show(
        merge_current_offers(spark.read.parquet(args.offers), store)
        .groupBy("action")
        .count()
    )


@_register_command(
    "backfill", "--warehouse", "--offers", "--created-before", "--output"
)
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """append late-arriving offers and updates missed by previous loads"""
    listing = spark.read.parquet(args.offers)
    history = Warehouse(spark, args.warehouse).history
    _write_or_show(upkeep.backfill(listing, history, args.created_before), args.output)


@_register_command("compact", "--warehouse", "--output")
def _compact(spark: SparkSession, args: Arguments) -> None:
    """rewrite the history to remove exact duplicates"""
    _write_or_show(
        upkeep.compact(Warehouse(spark, args.warehouse).history), args.output
    )


@_register_command("expired", "--warehouse", "--keep-commits")
def _list_expired(spark: SparkSession, args: Arguments) -> None:
    """list directories that no recent commit references; nothing is deleted"""
    for directory in find_expired_dirs(
        Warehouse(spark, args.warehouse).stores(), args.keep_commits
    ):
        print(directory)


@_register_command("unlock", "--warehouse")
def _unlock(spark: SparkSession, args: Arguments) -> None:
    """release the stale lock left by a killed refresh"""
    Warehouse(spark, args.warehouse).lock.force_release()


@_register_command("sql", "statement", "--warehouse", "--target", "--output")
def _run_sql(spark: SparkSession, args: Arguments) -> None:
    """run a SQL statement on a target's models"""
    Warehouse(spark, args.warehouse).targets[args.target].expose(as_default=True)
    _write_or_show(spark.sql(args.statement), args.output)


@_register_command("query", "name", "--data", "--set", "--output")
def _run_query(spark: SparkSession, args: Arguments) -> None:
    """run a named query on an export of the raw tables"""
    _write_or_show(QUERIES[args.name](spark, args.data, **args.parameters), args.output)


def _get_query_defaults(query_name: str) -> dict[str, object]:
    parameters = inspect.signature(QUERIES[query_name]).parameters.values()
    return {p.name: p.default for p in parameters if p.default is not p.empty}


def _parse_query_parameters(
    query_name: str, settings: Sequence[str]
) -> dict[str, object]:
    """Parse ``PARAMETER=VALUE`` pairs, converting each value to the type of its default."""
    defaults = _get_query_defaults(query_name)
    overrides = {}
    for name, _, text in (setting.partition("=") for setting in settings):
        if name not in defaults:
            raise ValueError(
                f"{query_name} takes {list(defaults) or 'no parameters'}, not {name}"
            )
        param_type = type(defaults[name])
        overrides[name] = (
            param_type.fromisoformat(text)
            if issubclass(param_type, date)
            else param_type(text)
        )
    return overrides


def _list_queries() -> None:
    for name, query in QUERIES.items():
        parameters = "".join(
            f" [{key}={value}]" for key, value in _get_query_defaults(name).items()
        )
        print(f"{name}{parameters}\n    {inspect.getdoc(query)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="offerhouse", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
    commands.add_parser("list", help="list the named queries with their parameters")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_queries()
        return 0
    if args.command == "query":
        try:
            args.parameters = _parse_query_parameters(args.name, args.set)
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("offerhouse").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    try:
        handler(create_session(f"offerhouse {args.command}"), args)
    except _EXPECTED_ERRORS as command_error:
        log.error("%s: %s", type(command_error).__name__, command_error)
        return 1
    return 0
