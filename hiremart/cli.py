"""Command-line interface: ``python -m hiremart --help``. The exit code is 0 only on success."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from hiremart.functions.fields import FIELD_PATTERNS, LOSSLESS_FIELD_PATTERNS
from hiremart.loading.tolerant import quarantine_of
from hiremart.maintenance.consolidation import MERGED_COMPANIES, MERGED_SKILLS
from hiremart.maintenance.history import VERSIONS
from hiremart.maintenance.statements import REJECTED_ROWS
from hiremart.plans.audit import Run, resume, run_steps
from hiremart.plans.build import STEPS, Build, incremental_load_step, steps_named
from hiremart.plans.incremental import REJECTED_CHANGES, REJECTED_PAIRS
from hiremart.runtime.session import get_session
from hiremart.sources.datasets import read_tables
from hiremart.sources.deliveries import SOURCE_FILES, DeliveryPaths
from hiremart.sources.warehouse import Warehouse
from hiremart.tables import (
    AUDIT_LOG,
    MARTS,
    NEW_PAIRS,
    POSTING_CHANGES,
    STAGING,
    STAR_SCHEMA,
)

# Tables registered in the catalog so SQL users and BI tools can query them by name.
CATALOG_TABLES = (
    *STAR_SCHEMA,
    *MARTS,
    STAGING,
    AUDIT_LOG,
    *map(quarantine_of, SOURCE_FILES),
    REJECTED_CHANGES,
    REJECTED_PAIRS,
    REJECTED_ROWS,
    VERSIONS,
    MERGED_COMPANIES,
    MERGED_SKILLS,
)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hiremart").setLevel(logging.INFO)
    return 0 if args.command(args) else 1


def _list_steps(args: argparse.Namespace) -> bool:
    for step in STEPS:
        print(
            f"{step.name:25}{', '.join(table.name for table in step.counted)}".rstrip()
        )
    return True


def _run_build(args: argparse.Namespace) -> bool:
    warehouse = _open(args.warehouse, args.buckets)
    delivery = DeliveryPaths(*args.files) if args.files else args.delivery
    field_patterns = LOSSLESS_FIELD_PATTERNS if args.lossless else FIELD_PATTERNS
    context = Build(warehouse, delivery, args.quarantine, args.as_of, field_patterns)
    steps = steps_named(*args.step) if args.step else STEPS
    return _print_run_summary((resume if args.resume else run_steps)(context, steps))


def _run_update(args: argparse.Namespace) -> bool:
    warehouse = _open(args.warehouse)
    batch = read_tables(warehouse.spark, args.batch, POSTING_CHANGES, NEW_PAIRS)
    return _print_run_summary(
        run_steps(Build(warehouse, as_of=args.as_of), [incremental_load_step(*batch)])
    )


def _print_run_summary(result: Run) -> bool:
    for step, report in result.reports.items():
        print(step)
        report.show(truncate=40)
    return result.succeeded


def _query(args: argparse.Namespace) -> bool:
    _open(args.warehouse).spark.sql(args.statement).show(args.rows, truncate=False)
    return True


def _open(root: str, num_buckets: int | None = None) -> Warehouse:
    warehouse = Warehouse(get_session(), root, num_buckets)
    warehouse.register(*CATALOG_TABLES)
    return warehouse


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hiremart", description="The job-postings warehouse."
    )
    subparsers = parser.add_subparsers(required=True)
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the warehouse's folder"
    )
    as_of_parser = argparse.ArgumentParser(add_help=False, parents=[warehouse_parser])
    as_of_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="snapshot date (today)",
    )

    subparsers.add_parser("steps", help="list the build steps").set_defaults(
        command=_list_steps
    )

    build_parser = subparsers.add_parser(
        "build", parents=[as_of_parser], help="load a delivery, build the marts"
    )
    source_group = build_parser.add_mutually_exclusive_group()
    source_group.add_argument("--delivery", help="the folder with the four CSV files")
    source_group.add_argument(
        "--files", nargs=4, metavar=DeliveryPaths._fields, help="a path for each"
    )
    build_parser.add_argument(
        "--lossless",
        action="store_true",
        help="accept fractions of seconds, exponents and NaN",
    )
    build_parser.add_argument(
        "--step",
        action="append",
        choices=[step.name for step in STEPS],
        help="run only this step",
    )
    build_parser.add_argument(
        "--resume", action="store_true", help="skip the steps already finished"
    )
    build_parser.add_argument(
        "--quarantine", action="store_true", help="set bad records aside"
    )
    build_parser.add_argument(
        "--buckets", type=int, help="buckets per table (by the delivery's size)"
    )
    build_parser.set_defaults(command=_run_build)

    update_parser = subparsers.add_parser(
        "update", parents=[as_of_parser], help="take in a batch of arrivals"
    )
    update_parser.add_argument(
        "batch", help="folder of posting_changes.parquet, new_job_skills.parquet"
    )
    update_parser.set_defaults(command=_run_update)

    sql_parser = subparsers.add_parser(
        "sql", parents=[warehouse_parser], help="query the published tables"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--rows", type=int, default=20, help="rows to show (20)")
    sql_parser.set_defaults(command=_query)
    return parser
