"""Command-line interface: `python -m fiberbooks <command>`. Exits with status 1 if a job fails."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from fiberbooks import rules
from fiberbooks.catalog import get_named_queries
from fiberbooks.plans import history_repair, intake, loads, modelling
from fiberbooks.plans.contract_run import ContractRun, SnapshotLoad
from fiberbooks.plans.database_close import run_database_close
from fiberbooks.plans.dollar_rate import DailyRate, RateBackfill, ResponseLanding
from fiberbooks.plans.jobs import JobResult, Locations, Workspace
from fiberbooks.plans.ledger_copy import run_ledger_copy
from fiberbooks.plans.monthly_close import CLOSE_JOBS, run_monthly_close
from fiberbooks.plans.pruned_extract import PrunedExtract
from fiberbooks.plans.rollout import run_rollout
from fiberbooks.session import build_session
from fiberbooks.sources.jdbc import load_databases
from fiberbooks.sources.store import SourceError, Store
from fiberbooks.streaming import billing, current, events
from fiberbooks.streaming.sinks import StreamConfig

log = logging.getLogger(__name__)

JOBS = {
    "contracts": ContractRun,
    "pruned-extract": PrunedExtract,
    "land-responses": ResponseLanding,
    "daily-rate": DailyRate,
    "rate-backfill": RateBackfill,
    "cards": loads.CardLoad,
    "descriptions": loads.DescriptionLoad,
    "ports": loads.PortLoad,
    "work-occupancy": loads.WorkOccupancyLoad,
    "snapshot": SnapshotLoad,
    "adopt-history": history_repair.HistoryMigration,
    "totals-backfill": history_repair.TotalsBackfill,
    "land-ledger": intake.LedgerLanding,
    "task-records": intake.TaskRecordLoad,
    "source-audit": intake.SourceAudit,
    "churn-risk": modelling.ChurnRisk,
    "work-budgets": modelling.WorkBudgets,
    "payment-segments": modelling.PaymentSegments,
    "collections-forecast": modelling.CollectionsForecast,
}
STREAMS = {
    "rates": current.follow_rates,
    "descriptions": current.follow_descriptions,
    "activation-dates": current.follow_activation_dates,
    "tech-changes": current.follow_tech_changes,
    "customer-totals": billing.follow_customer_totals,
    "daily-totals": billing.follow_daily_totals,
    "account-log": events.follow_account_log,
    "ticket-matches": events.follow_ticket_matches,
    "ticket-episodes": events.follow_ticket_episodes,
}
_OPTIONS = {
    "source": {"required": True, "help": "folder with the extracts"},
    "output": {"required": True, "help": "folder to publish to"},
    "previous": {
        "help": "folder with the previous state (default: the latest release of --output)"
    },
    "start_over": {
        "action": "store_true",
        "help": "with --previous: discard what other runs published in --output",
    },
    "run_date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "date of the run, as YYYY-MM-DD",
    },
    "first_day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first day of the range, as YYYY-MM-DD",
    },
    "last_day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "last day of the range, as YYYY-MM-DD",
    },
    "only": {
        "nargs": "+",
        "choices": list(CLOSE_JOBS),
        "default": (),
        "help": "run and publish just these jobs",
    },
    "keep_releases": {
        "type": int,
        "default": 10,
        "help": "spare what this many latest releases list (default: 10)",
    },
    "tenant": {"required": True, "choices": rules.TENANTS},
    "dry_run": {
        "action": "store_true",
        "help": "show the pending rows and publish nothing",
    },
    "review": {"help": "with --dry-run: new folder that receives all pending rows"},
    "databases": {
        "required": True,
        "type": load_databases,
        "help": "JSON file with a JDBC database per role",
    },
    "whole_extracts": {
        "action": "store_true",
        "help": "also extract the rows that only reports need",
    },
    "collation": {
        "help": "Spark collation that compares labels and states, such as UNICODE_CI_AI to ignore accents"
    },
    "cut": {
        "type": datetime.fromisoformat,
        "help": "take rows recorded up to this time (default: all that are there)",
    },
    "buckets": {
        "type": int,
        "help": "on the first run: keep the copy in this many buckets by account",
    },
    "files_per_batch": {
        "type": int,
        "help": "most files in one batch (default: all that are there)",
    },
    "poll_seconds": {
        "type": int,
        "help": "keep running and look for files this often (default: stop when done)",
    },
}
_JOB_OPTIONS = (
    "source",
    "output",
    "previous",
    "start_over",
    "collation",
    "dry_run",
    "review",
)
_SETTINGS = ("tenant", "run_date", "first_day", "last_day", "databases")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fiberbooks").setLevel(logging.INFO)
    try:
        return options.handler(build_session(f"fiberbooks {options.command}"), options)
    except SourceError as error:
        log.error("%s", error)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fiberbooks", description="Back-office analytics for fiber roll-outs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str,
        help_text: str,
        handler: Callable,
        *option_names: str,
        optional: Sequence[str] = (),
    ):
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(handler=handler)
        for option in (*option_names, *optional):
            overrides = {"required": False} if option in optional else {}
            subparser.add_argument(
                f"--{option.replace('_', '-')}", **{**_OPTIONS[option], **overrides}
            )
        return subparser

    add_command(
        "monthly-close",
        "Runs works, both tenants' contracts and the dollar rate.",
        _handle_close,
        *_JOB_OPTIONS,
        "run_date",
    )
    database_close_options = (
        "databases",
        "source",
        "output",
        "run_date",
        "only",
        "whole_extracts",
        "collation",
    )
    database_close_help = "Extracts the databases, runs the close and publishes it."
    add_command(
        "database-close",
        database_close_help,
        _handle_database_close,
        *database_close_options,
        "dry_run",
        "review",
    )
    copy_ledger_help = (
        "Adds the bills and payments that have arrived since the last run to a copy."
    )
    add_command(
        "copy-ledger",
        copy_ledger_help,
        _handle_copy_ledger,
        "source",
        "output",
        "cut",
        "buckets",
        optional=["databases"],
    )
    add_command(
        "rollout",
        "Registers finished works and updates their ports.",
        _handle_rollout,
        *_JOB_OPTIONS,
        "run_date",
    )
    for name, job_class in JOBS.items():
        parameters = inspect.signature(job_class).parameters
        optional = [
            setting
            for setting in _get_accepted_settings(job_class)
            if parameters[setting].default is None
        ]
        required = [
            setting
            for setting in _get_accepted_settings(job_class)
            if setting not in optional
        ]
        add_command(
            name,
            inspect.getdoc(job_class).splitlines()[0],
            _handle_job,
            *_JOB_OPTIONS,
            *required,
            optional=optional,
        )
    stream_parser = add_command(
        "stream",
        "Keeps a table current.",
        _handle_stream,
        "source",
        "output",
        "files_per_batch",
        "poll_seconds",
    )
    stream_parser.add_argument("name", choices=STREAMS)
    query_parser = add_command(
        "query",
        "Shows or saves a named query.",
        _handle_query,
        "source",
        optional=("output", "run_date", "tenant"),
    )
    query_parser.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="one of: %(choices)s"
    )
    add_command(
        "superseded",
        "Lists the folders that no kept release needs.",
        _handle_superseded,
        "output",
        "keep_releases",
    )
    return parser


def _get_accepted_settings(target: Callable) -> list[str]:
    return [name for name in _SETTINGS if name in inspect.signature(target).parameters]


def _get_provided_settings(
    target: Callable, options: argparse.Namespace
) -> dict[str, object]:
    return {
        name: getattr(options, name)
        for name in _get_accepted_settings(target)
        if getattr(options, name)
    }


def _build_locations(options: argparse.Namespace) -> Locations:
    return Locations(
        options.source,
        options.output,
        options.previous,
        options.start_over,
        options.collation,
    )


def _handle_close(spark: SparkSession, options: argparse.Namespace) -> int:
    return _report_results(
        run_monthly_close(
            spark, _build_locations(options), options.run_date, options.dry_run
        ),
        options,
    )


def _handle_rollout(spark: SparkSession, options: argparse.Namespace) -> int:
    return _report_results(
        [
            run_rollout(
                spark, _build_locations(options), options.run_date, options.dry_run
            )
        ],
        options,
    )


def _handle_database_close(spark: SparkSession, options: argparse.Namespace) -> int:
    location_args = options.databases, options.source, options.output
    close_kwargs = {
        "whole_extracts": options.whole_extracts,
        "collation": options.collation,
    }
    return _report_results(
        run_database_close(
            spark,
            *location_args,
            options.run_date,
            options.dry_run,
            options.only,
            **close_kwargs,
        ),
        options,
    )


def _handle_copy_ledger(spark: SparkSession, options: argparse.Namespace) -> int:
    result = run_ledger_copy(
        spark,
        options.source,
        options.output,
        options.cut,
        options.buckets,
        options.databases,
    )
    return _report_results([result], options)


def _handle_job(spark: SparkSession, options: argparse.Namespace) -> int:
    workspace = Workspace(spark, _build_locations(options), options.dry_run)
    job_class = JOBS[options.command]
    return _report_results(
        [
            workspace.run(
                job_class(workspace, **_get_provided_settings(job_class, options))
            )
        ],
        options,
    )


def _handle_stream(spark: SparkSession, options: argparse.Namespace) -> int:
    stream_config = StreamConfig(
        spark,
        options.source,
        options.output,
        options.files_per_batch,
        options.poll_seconds,
    )
    stream_config.start(STREAMS[options.name]).wait()
    return 0


def _handle_query(spark: SparkSession, options: argparse.Namespace) -> int:
    query = get_named_queries()[options.name]
    df = query(spark, options.source, **_get_provided_settings(query, options))
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)
    return 0


def _handle_superseded(spark: SparkSession, options: argparse.Namespace) -> int:
    for folder in Store(spark, options.output).superseded(options.keep_releases):
        print(folder)
    return 0


def _report_results(results: Sequence[JobResult], options: argparse.Namespace) -> int:
    for result in results:
        for step, pending in result.pending.items():
            if options.review:
                pending.ordered().write.parquet(
                    f"{options.review}/{result.outcome.job}/{step}"
                )
            else:
                print(
                    f"{result.outcome.job} / {step}: {pending.rows.count()} pending rows"
                )
                pending.ordered().show()
    return 0 if all(result.outcome.succeeded for result in results) else 1
