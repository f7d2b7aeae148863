"""Command-line interface for ``python -m cartferry`` and spark-submit."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from cartferry.delivery.dry_run import DryRun
from cartferry.delivery.transport import HeaderFile, HttpTransport, Transport
from cartferry.jobs import JOBS, parameters, get_job_summary
from cartferry.plans.entities import ENTITIES
from cartferry.plans.extraction import extract_shop
from cartferry.plans.migration import Migration, Mode
from cartferry.session import build_session
from cartferry.settings import DEFAULT_SETTINGS, Settings
from cartferry.sources.database import Database
from cartferry.sources.extracts import Shop


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cartferry").setLevel(logging.INFO)
    arguments.command(arguments)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:27}{get_job_summary(job)}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    options = {
        "workspace": arguments.workspace,
        "settings": arguments.settings,
        "transport": _get_transport(arguments),
    }
    job_kwargs = {
        name: value for name, value in options.items() if name in parameters(job)
    }
    result_df = job(build_session(), arguments.source, **job_kwargs)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


def _migrate(arguments: argparse.Namespace) -> None:
    transport = _get_transport(arguments)
    if transport is None and arguments.mode != Mode.STAGE:
        raise SystemExit("cartferry migrate: give --target or --dry-run, or only stage")
    shop = Shop(build_session(), arguments.source)
    shop.check_schemas()
    migration = Migration(shop, arguments.workspace, arguments.settings)
    if arguments.adopt_replies:
        migration.courier.ledger.record(shop.replies)
    migration.run(arguments.entities, arguments.mode, transport)
    migration.summary(arguments.entities).orderBy("entity").show()
    migration.set_aside(arguments.entities).groupBy("entity", "reason").count().show()


def _extract(arguments: argparse.Namespace) -> None:
    print(extract_shop(build_session(), arguments.database, arguments.workspace).folder)


def _get_transport(arguments: argparse.Namespace) -> Transport | None:
    if arguments.target:
        rate_limits = arguments.calls_per_second, arguments.senders, arguments.wave_size
        return HttpTransport(arguments.target, arguments.headers, *rate_limits)
    return DryRun() if arguments.dry_run else None


def _load_settings(path: str) -> Settings:
    return Settings.from_json(Path(path).read_text(encoding="utf-8"))


def _load_database_config(path: str) -> Database:
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cartferry", description="Move a web shop with Spark."
    )
    commands = parser.add_subparsers(required=True)
    shop = argparse.ArgumentParser(add_help=False)
    shop.add_argument("--source", required=True, help="folder of Parquet extracts")
    shop.add_argument(
        "--settings", type=_load_settings, default=DEFAULT_SETTINGS, help="JSON file"
    )

    delivery = argparse.ArgumentParser(add_help=False)
    target_group = delivery.add_mutually_exclusive_group()
    target_group.add_argument("--target", help="https address of the target's API")
    target_group.add_argument("--dry-run", action="store_true", help="send nothing")
    delivery.add_argument(
        "--headers",
        type=HeaderFile,
        default=dict,
        help="JSON file of headers, on the executors",
    )
    delivery.add_argument(
        "--calls-per-second", type=float, default=HttpTransport.calls_per_second
    )
    delivery.add_argument("--senders", type=int, default=HttpTransport.senders)
    delivery.add_argument("--wave-size", type=int, default=HttpTransport.wave_size)

    commands.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run = commands.add_parser("run", parents=[shop, delivery], help="run one job")
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--workspace", help="folder of the tables that the job keeps or reads"
    )
    run.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )

    migrate = commands.add_parser(
        "migrate", parents=[shop, delivery], help="stage and deliver"
    )
    migrate.set_defaults(command=_migrate)
    migrate.add_argument("--workspace", required=True, help="folder for all state")
    migrate.add_argument(
        "--entities", nargs="+", choices=ENTITIES, default=list(ENTITIES)
    )
    migrate.add_argument("--mode", type=Mode, choices=list(Mode), default=Mode.BOTH)
    migrate.add_argument(
        "--adopt-replies",
        action="store_true",
        help="take earlier ids from the api_replies extract",
    )

    extract = commands.add_parser(
        "extract", help="copy the live database into extracts"
    )
    extract.set_defaults(command=_extract)
    extract.add_argument(
        "--database", type=_load_database_config, required=True, help="JSON file"
    )
    extract.add_argument(
        "--workspace", required=True, help="folder that receives the extracts"
    )
    return parser
