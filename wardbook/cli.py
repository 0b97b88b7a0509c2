"""Load, maintain and query a warehouse of service requests."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardbook.functions.rules import LEGACY_RULES, STANDARD_RULES
from wardbook.plans import maintenance
from wardbook.plans.corrections import replay_quarantine, upsert_latest
from wardbook.plans.load import DEFAULT_MAX_COMMITS, run_load
from wardbook.plans.rollback import roll_back
from wardbook.quality.runs import build_last_run_report
from wardbook.queries import discover_queries
from wardbook.session import get_session
from wardbook.sources.csv_exports import Exports
from wardbook.sources.database import Database
from wardbook.storage.ledger import FULL, RUN_MODES
from wardbook.storage.quarantine import Quarantine
from wardbook.storage.warehouse import Warehouse
from wardbook.streaming.inbox import Inbox
from wardbook.streaming.ingest import ingest_exports, ingest_feed

# Use the standard PostgreSQL environment variables to keep credentials off the command line.
_CREDENTIAL_ENV_VARS = {"user": "PGUSER", "password": "PGPASSWORD"}


def init(warehouse: str, adopt: str | None) -> DataFrame:
    """Create any missing tables."""
    return Warehouse(get_session(), warehouse).initialize(requests=adopt).describe()


def check(source: str) -> DataFrame:
    """Show how the headers of CSV exports differ from the expected fields."""
    return Exports.read(get_session(), source).header_report().orderBy("file_name")


def run(
    warehouse: str,
    source: str,
    mode: str,
    chunk_size: int | None,
    commits: int,
    legacy: bool,
    dry_run: bool,
) -> None:
    """Load CSV exports."""
    target = Warehouse(get_session(), warehouse)
    rules = LEGACY_RULES if legacy else STANDARD_RULES
    result = run_load(
        target,
        source,
        mode,
        rules=rules,
        chunk_size=chunk_size,
        commits=commits,
        dry_run=dry_run,
    )
    metrics = {
        "read": result.counts.rows_read,
        "parse errors": result.counts.parse_errors,
        "extracted": result.counts.extracted,
        "rejected": result.counts.rejected,
    }
    if dry_run:
        metrics["would load"] = result.counts.clean
    else:
        metrics |= {
            "loaded": result.counts.inserted,
            "now stored": target.requests.read().count(),
        }
    print("\n".join(f"{name}: {count}" for name, count in metrics.items()))


def ingest(warehouse: str, source: str) -> None:
    """Incrementally load new feed files and update the summaries."""
    target = Warehouse(get_session(), warehouse)
    feed = Inbox.of_feed(target.spark, source).stream()
    ingest_feed(feed, target, *target.summaries, target.requests.statistics)


def watch(warehouse: str, source: str) -> None:
    """Incrementally load new CSV exports and update the summaries."""
    target = Warehouse(get_session(), warehouse)
    for file_name in ingest_exports(
        source, target, *target.summaries, target.requests.statistics
    ):
        print(f"refused: {file_name}")


def progress(warehouse: str) -> DataFrame:
    """Show the committed chunks of chunked loads, most recent first."""
    return (
        _open_existing_warehouse(warehouse)
        .progress.contents()
        .orderBy("run", "chunk_no", ascending=False)
    )


def rollback(warehouse: str) -> DataFrame:
    """Roll back requests written after the last completed run."""
    return (
        roll_back(_open_existing_warehouse(warehouse))
        .groupBy("undone_run")
        .count()
        .orderBy("undone_run")
    )


def upsert(warehouse: str, source: str) -> DataFrame:
    """Upsert closures and corrections from CSV exports into the requests table."""
    target = _open_existing_warehouse(warehouse)
    changes = upsert_latest(
        target.requests, Exports.read(target.spark, source).raw_rows()
    )
    return changes.groupBy("action").count()


def replay(warehouse: str) -> None:
    """Load quarantined rows that pass the standard rules, leaving the quarantine unchanged."""
    target = _open_existing_warehouse(warehouse)
    replay_rejects = Quarantine.by_run_date(
        target.spark, f"{target.root}/still_bad_rows"
    )
    recovered = replay_quarantine(
        target.requests, target.quarantine.read(), replay_rejects
    )
    print(f"recovered: {recovered.count()}")


def refresh(warehouse: str, concurrently: bool) -> None:
    """Recompute both summaries."""
    _open_existing_warehouse(warehouse).refresh(concurrently)


def optimize(warehouse: str) -> DataFrame:
    """Compact small files and gather statistics."""
    target = _open_existing_warehouse(warehouse)
    maintenance.compact(target.requests)
    target.ledger.overwrite(target.ledger.contents())
    target.requests.key_digest.catch_up(target.requests)
    return target.requests.analyze()


def last_run(warehouse: str) -> DataFrame:
    """Show the number of stored requests and the latest run."""
    target = _open_existing_warehouse(warehouse)
    return build_last_run_report(target.requests.read(), target.ledger.contents())


def publish(warehouse: str, url: str) -> None:
    """Publish requests to a relational database, skipping those already present."""
    target = _open_existing_warehouse(warehouse)
    properties = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    database = Database(target.spark, url, properties).create()
    print(f"inserted: {database.publish(target.requests.read())}")


def sql(warehouse: str, statement: str) -> DataFrame:
    """Run Spark SQL over the warehouse's tables."""
    return _open_existing_warehouse(warehouse).connect().sql(statement)


def queries() -> None:
    """List the named queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name:<28} {query_fn.__doc__.splitlines()[0]}")


def query(name: str, data: str) -> DataFrame:
    """Run a named query on a data folder."""
    return discover_queries()[name](get_session(), data)


_COMMANDS = (
    init,
    check,
    run,
    progress,
    rollback,
    ingest,
    watch,
    upsert,
    replay,
    refresh,
    optimize,
    last_run,
    publish,
    sql,
    queries,
    query,
)

# Maps each command parameter to its CLI flag and argparse options.
_OPTIONS = {
    "warehouse": (
        "--warehouse",
        {"required": True, "help": "folder or URI of the warehouse"},
    ),
    "adopt": (
        "--adopt",
        {"help": "Parquet requests that a new table starts from, uncopied"},
    ),
    "source": ("--input", {"required": True, "help": "file, folder or path pattern"}),
    "mode": ("--mode", {"choices": RUN_MODES, "default": FULL}),
    "chunk_size": (
        "--chunk-size",
        {"type": int, "help": "deduplicate within so many rows"},
    ),
    "commits": (
        "--commits",
        {"type": int, "default": DEFAULT_MAX_COMMITS, "help": "groups of chunks"},
    ),
    "legacy": (
        "--legacy-rules",
        {"action": "store_true", "help": "strict times, any type"},
    ),
    "dry_run": (
        "--dry-run",
        {"action": "store_true", "help": "count only and write nothing"},
    ),
    "concurrently": (
        "--concurrently",
        {"action": "store_true", "help": "compute both at once"},
    ),
    "url": ("--url", {"required": True, "help": "JDBC URL of the database"}),
    "statement": ("--statement", {"required": True}),
    "name": (
        "--name",
        {"required": True, "choices": discover_queries(), "metavar": "NAME"},
    ),
    "data": ("--data", {"required": True, "help": "folder of the Parquet tables"}),
}


def _open_existing_warehouse(root: str) -> Warehouse:
    warehouse = Warehouse(get_session(), root)
    if not warehouse.requests.exists():
        raise SystemExit(f"there is no warehouse at {root}; create one with init")
    return warehouse


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardbook", description=__doc__)
    parser.add_argument(
        "--show", type=int, default=50, help="most result rows to print"
    )
    parser.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    subparsers = parser.add_subparsers(required=True)
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters:
            flag, options = _OPTIONS[parameter]
            subparser.add_argument(flag, dest=parameter, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print or write its result."""
    args = vars(_build_parser().parse_args(argv))
    command, max_rows, output_path = (
        args.pop(name) for name in ("command", "show", "output")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardbook").setLevel(logging.INFO)
    result = command(**args)
    if result is not None and output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(max_rows, truncate=False)
