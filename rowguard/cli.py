"""Command-line interface for running jobs from a shell or a scheduler."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from rowguard.operators.enforce import secure_read
from rowguard.plans.maintenance import roll_back
from rowguard.plans.policy_store import PolicyStore
from rowguard.plans.sync import SyncOptions, preflight, sync
from rowguard.queries.registry import JOBS
from rowguard.schemas import DEFAULT_PAIRS, TABLES_SCHEMA, TableName
from rowguard.session import build_session
from rowguard.sources.files import read_folder
from rowguard.sources.warehouse import discover_tables, list_namespaces, quoted
from rowguard.streaming.inbox import InboxWatcher, make_grace_period_cutoff


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_KEY_VALUE_OPTIONS = dict(type=_pair, action="append", default=[])
_ARGUMENTS = {
    "--inbox": dict(
        required=True,
        help="a rule sheet, or a folder of them with a YYYY-MM-DD subfolder per delivery",
    ),
    "--tables": dict(
        help="Parquet list of the tables that exist, with their columns; by default Spark's catalogs"
    ),
    "--project": dict(
        _KEY_VALUE_OPTIONS,
        metavar="PROJECT=CATALOG",
        help="a project's Spark catalog, if their names differ",
    ),
    "--lookup": dict(
        _KEY_VALUE_OPTIONS,
        metavar="NAME=SOURCE",
        help="a table, or a Parquet path, that filters may query as NAME",
    ),
    "--store": dict(
        required=True,
        help="folder of the site's rules, catalog, audit log and change table",
    ),
    "--pairs": dict(
        type=int, default=DEFAULT_PAIRS, help="condition pairs per sheet row"
    ),
    "--scope": dict(
        choices=["listed", "all"],
        default="listed",
        help="the tables whose policies are replaced",
    ),
    "--strict": dict(
        action="store_true",
        help="also refuse rejected files, half-filled pairs and name collisions",
    ),
    "--allow-empty": dict(
        action="store_true", help="accept a delivery without policies"
    ),
    "--deprecate": dict(action="store_true", help="mark older batches as deprecated"),
    "--legacy": dict(
        action="store_true", help="use last-rule hashes and the hash-only diff"
    ),
    "--grace-days": dict(
        type=int, default=1, help="days to wait for a delivery's late files"
    ),
    "--table": dict(
        required=True, type=TableName.parse, help="the table's name in the catalog"
    ),
    "--data": dict(
        help="the table's Parquet data; by default it is read from its project's catalog"
    ),
    "--principal": dict(required=True, help="such as user:ana@example.com"),
    "--output": dict(
        help="new folder for the result as Parquet; without it, the first rows are shown"
    ),
    "job": dict(choices=sorted(JOBS), metavar="JOB", help="see the jobs command"),
    "data_dir": dict(help="folder of the company's tables"),
}
_INBOX_ARGUMENTS = "--inbox --tables --project --lookup --pairs"
_SYNC_ARGUMENTS = (
    f"{_INBOX_ARGUMENTS} --store --scope --strict --allow-empty --deprecate --legacy"
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. The exit status is 1 if a sync is rejected or there is nothing to roll back."""
    parser = argparse.ArgumentParser(
        prog="rowguard", description="Row-level security from sheets of access rules."
    )
    subparsers = parser.add_subparsers(required=True)
    for command, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name in arg_names.split():
            subparser.add_argument(name, **_ARGUMENTS[name])
    args = parser.parse_args(argv)
    return args.command(args) or 0


def _sync(given: argparse.Namespace) -> int:
    """Apply the policies from the latest delivery."""
    spark = _create_session_with_lookups(given)
    files = read_folder(spark, given.inbox)
    store = PolicyStore(spark, given.store)
    report = sync(
        files, _load_tables(spark, given), store, options=_build_sync_options(given)
    )
    print(report)
    return int(bool(report.refusals))


def _watch(given: argparse.Namespace) -> None:
    """Ingest new files and sync every closed delivery in order."""
    spark = _create_session_with_lookups(given)
    store = PolicyStore(spark, given.store)
    watcher = InboxWatcher(
        store,
        _load_tables(spark, given),
        make_grace_period_cutoff(given.grace_days),
        _build_sync_options(given),
    )
    watcher.catch_up(read_folder(spark, given.inbox))
    for delivery_date, outcome in watcher.deliveries().items():
        print(delivery_date, outcome)


def _preflight(given: argparse.Namespace) -> None:
    """Count the blocking issues in each delivery without applying changes."""
    spark = _create_session_with_lookups(given)
    _write_or_show(
        preflight(
            read_folder(spark, given.inbox), _load_tables(spark, given), given.pairs
        ),
        given.output,
    )


def _rollback(given: argparse.Namespace) -> int:
    """Restore the policies from the previous batch."""
    batch_id = roll_back(
        PolicyStore(build_session(), given.store),
        datetime.now(timezone.utc),
        given.deprecate,
    )
    print(
        "there is no earlier batch"
        if batch_id is None
        else f"restored as batch {batch_id}"
    )
    return int(batch_id is None)


def _read(given: argparse.Namespace) -> None:
    """Read a protected table as the given principal."""
    spark = _create_session_with_lookups(given)
    catalog = PolicyStore(spark, given.store).catalog()
    spark_table_name = given.table._replace(
        proyecto=dict(given.project).get(given.table.proyecto, given.table.proyecto)
    )
    df = (
        spark.read.parquet(given.data)
        if given.data
        else spark.table(".".join(map(quoted, spark_table_name)))
    )
    _write_or_show(secure_read(df, catalog, given.table, given.principal), given.output)


def _run(given: argparse.Namespace) -> None:
    """Run a built-in job."""
    _write_or_show(JOBS[given.job](build_session(), given.data_dir), given.output)


def _jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in JOBS.items():
        print(f"{name:28} {job.__doc__.splitlines()[0]}")


def _create_session_with_lookups(given: argparse.Namespace) -> SparkSession:
    spark = build_session()
    for name, source in given.lookup:
        (
            spark.read.parquet(source) if "/" in source else spark.table(source)
        ).createOrReplaceTempView(name)
    return spark


def _load_tables(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    if given.tables:
        return spark.read.schema(TABLES_SCHEMA).parquet(given.tables)
    catalogs = dict(given.project) or {
        catalog.name: catalog.name for catalog in spark.catalog.listCatalogs()
    }
    tables_df, unreadable_df = discover_tables(spark, list_namespaces(spark, catalogs))
    for *name_parts, reason in unreadable_df.toLocalIterator():
        print(
            f"{TableName(*name_parts)} could not be looked up: {reason}",
            file=sys.stderr,
        )
    return tables_df


def _build_sync_options(given: argparse.Namespace) -> SyncOptions:
    options = {
        name: getattr(given, name)
        for name in ("scope", "strict", "allow_empty", "deprecate", "legacy")
    }
    return SyncOptions(n_pairs=given.pairs, **options)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


_COMMANDS: dict[Callable[[argparse.Namespace], int | None], str] = {
    _sync: _SYNC_ARGUMENTS,
    _watch: f"{_SYNC_ARGUMENTS} --grace-days",
    _preflight: f"{_INBOX_ARGUMENTS} --output",
    _rollback: "--store --deprecate",
    _read: "--store --table --data --project --lookup --principal --output",
    _run: "job data_dir --output",
    _jobs: "",
}
