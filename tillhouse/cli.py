"""The command line: ``python -m tillhouse --warehouse PATH COMMAND``, or ``spark-submit tillhouse/__main__.py``.

The exit status is 0 on success, 1 when a test errs or a gate fails, and 2 when the job could not finish. A scheduler
should alert on both, and retry only on 2.
"""

import argparse
import logging
import re
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.analytics.metrics import UndeclaredError, query_metric
from tillhouse.bronze.archive import archive_old_rows, build_tier_report
from tillhouse.bronze.tables import Bronze
from tillhouse.dataset import Dataset
from tillhouse.entities import CUSTOMERS, ENTITIES, ORDER_ITEMS, ORDERS, Entity
from tillhouse.functions.dates import utc_now
from tillhouse.handover import list_unused_revision_dirs
from tillhouse.plans.audits import AUDITS, publish_audit
from tillhouse.plans.backfill import backfill_orders
from tillhouse.plans.build import build_models
from tillhouse.plans.catalog import LAYERS, MODELS, resolve_upstream_tables
from tillhouse.plans.control_totals import control_totals
from tillhouse.plans.nightly import STAGES, NightlyJob
from tillhouse.plans.reports import REPORTS, publish_report
from tillhouse.plans.stored import Stored, read_stored, register_views
from tillhouse.plans.takeover import import_warehouse
from tillhouse.plans.verification import verify_warehouse
from tillhouse.rules import HOT_TIER_DAYS, Settings
from tillhouse.session import build_session, run_in_parallel
from tillhouse.sources.landing import Capture
from tillhouse.sources.seeds import SEED_SCHEMA, Seeds, load_seed
from tillhouse.storage.schema_guard import SchemaChangeError
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import loads, orders, summaries
from tillhouse.streaming.runtime import drain, read_feed

log = logging.getLogger(__name__)

CAPTURES = {"change-time": Capture.CHANGE_TIME, "arrival-time": Capture.ARRIVAL_TIME}
LINE_ENDS = {"lf": "\n", "crlf": "\r\n", "any": None}

# The streaming jobs without options of their own, from the warehouse and a function that opens an entity's feed.
FEED_STREAMS = {
    "customers": lambda warehouse, feed: loads.upsert_bronze(
        warehouse, CUSTOMERS, feed(CUSTOMERS)
    ),
    "order-dedup": lambda warehouse, feed: orders.deduplicate_changes(
        warehouse, feed(ORDERS)
    ),
    "order-validation": lambda warehouse, feed: orders.validate_changes(
        warehouse, feed(ORDERS)
    ),
    "order-summaries": lambda warehouse, feed: summaries.maintain_summaries(
        warehouse, feed(ORDERS)
    ),
    "feed-monitor": lambda warehouse, feed: orders.monitor_feed(
        warehouse, feed(ORDERS)
    ),
}


def import_history(warehouse: Warehouse, args: Namespace) -> None:
    """Start the bronze tables and the customers' history from existing raw tables."""
    import_warehouse(warehouse, Dataset(warehouse.spark, args.source).bronze)
    _show(control_totals(warehouse))


def nightly(warehouse: Warehouse, args: Namespace) -> bool:
    """Extract, land, merge into bronze, build the models, test and gate."""
    feeds = _read_feeds(warehouse, args.source, args.deletions)
    job = NightlyJob(
        warehouse,
        feeds,
        campaign_inbox=args.campaigns,
        campaign_line_end=LINE_ENDS[args.line_end],
        capture=CAPTURES[args.capture],
        full_refresh=args.full_refresh,
        snapshots=args.snapshots,
    )
    passed = job.run(args.run_time, args.through)
    _show(control_totals(warehouse))
    return passed


def build(warehouse: Warehouse, args: Namespace) -> None:
    """Bring the silver and gold models up to date with bronze."""
    chosen = args.model or MODELS
    names = resolve_upstream_tables(*chosen) if args.upstream else chosen
    build_models(
        warehouse, args.run_time, args.layer or LAYERS, names, args.full_refresh
    )
    _show(control_totals(warehouse))


def check(warehouse: Warehouse, args: Namespace) -> bool:
    """Run the declared tests and the gates on the stored tables."""
    return verify_warehouse(
        warehouse, args.run_time, _read_feeds(warehouse, args.source)
    )


def backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Merge the order changes of a window of order dates, however late, and repair the models."""
    backfill_orders(
        warehouse,
        Dataset(warehouse.spark, args.source).feed(ORDERS),
        args.first,
        args.last,
        args.run_time,
    )
    _show(control_totals(warehouse))


def report(warehouse: Warehouse, args: Namespace) -> None:
    """Compute metrics, reports or forecasts from the stored models, and store them under reports/."""
    _publish(publish_report, Stored(warehouse, args.run_time), args.name)


def metric(warehouse: Warehouse, args: Namespace) -> None:
    """Compute one declared metric at one grain, by the chosen dimensions."""
    _show(
        query_metric(
            read_stored(warehouse, "fct_orders"), args.name, args.grain, args.by
        ),
        args.rows,
    )


def audit(warehouse: Warehouse, args: Namespace) -> None:
    """Find out what staging dropped, what disagrees and what came late, and store the findings under audits/."""
    _publish(
        publish_audit,
        Stored(warehouse, args.run_time, _read_feeds(warehouse, args.source)),
        args.name,
    )


def sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a Spark SQL query on the stored tables."""
    register_views(warehouse, only=re.findall(r"\w+", args.query.lower()))
    result = warehouse.spark.sql(args.query)
    if args.save:
        result = warehouse.table("reports", args.save).replace(result).read()
    result.show(args.rows, truncate=False)


def status(warehouse: Warehouse, args: Namespace) -> bool:
    """Show how the last attempt at each job ended. The exit status is 1 if any of them failed."""
    attempts = warehouse.last_attempts()
    _show(attempts)
    return attempts.filter("status = 'failed'").isEmpty()


def seed(warehouse: Warehouse, args: Namespace) -> None:
    """Load a folder's hand-kept CSV files as a typed table."""
    types = StructType.fromDDL(args.columns) if args.columns else SEED_SCHEMA
    line_end = LINE_ENDS[args.line_end]
    if args.by_name:
        table = Seeds(warehouse, args.name, types).load(args.folder, line_end).rows
    else:
        table = load_seed(warehouse, args.name, args.folder, types, line_end)
    _show(table.read(), rows=10)


def archive(warehouse: Warehouse, args: Namespace) -> None:
    """Move old bronze rows to the archive tier."""
    tables = [Bronze(warehouse, entity) for entity in ENTITIES]
    run_in_parallel(
        warehouse.spark,
        lambda bronze: archive_old_rows(bronze, args.run_time.date(), args.hot_days),
        tables,
    )
    _show(build_tier_report(tables))


def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Rewrite the tables that appends have left with more folders than partitions."""
    for table in warehouse.tables():
        if len(table.folders) > len(table.partitions):
            table.replace(table.read().hint("rebalance"))


def unused(warehouse: Warehouse, args: Namespace) -> None:
    """List the folders that no table needs any more. They may be removed while no job is running."""
    for table in warehouse.tables():
        for folder in (*table.unused_folders(), *list_unused_revision_dirs(table)):
            print(folder)


def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job on the files that appear in an inbox."""

    def feed(entity):
        return read_feed(warehouse.spark, entity, f"{args.inbox}/{entity.feed}")

    if args.job == "campaigns":
        writer = loads.ingest_campaigns(warehouse, args.inbox, LINE_ENDS[args.line_end])
    elif args.job == "order-lines":
        writer = orders.pair_orders_with_lines(
            warehouse, feed(ORDERS), feed(ORDER_ITEMS), args.groups, args.hot_orders
        )
    else:
        writer = FEED_STREAMS[args.job](warehouse, feed)
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        drain(writer)


def build_parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(
        prog="tillhouse",
        description="Jobs of a retailer's bronze/silver/gold warehouse.",
    )
    root.add_argument(
        "--warehouse", required=True, help="the folder that holds all tables"
    )
    root.add_argument(
        "--run-time",
        type=_utc_time,
        default=utc_now(),
        help="the run's time (default: now, in UTC)",
    )
    root.add_argument(
        "--line-end",
        choices=LINE_ENDS,
        default="lf",
        help="what ends a line of a CSV file",
    )
    settings = f"a setting for this run only: {', '.join(vars(Settings()))}"
    root.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help=settings
    )
    commands = root.add_subparsers(required=True, metavar="COMMAND")

    def command(run) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        return options

    source = {"help": "a folder with one <table>.parquet per raw table or feed"}
    full_refresh = {
        "action": "store_true",
        "help": "rebuild the models instead of updating them",
    }

    command(import_history).add_argument("--source", required=True, **source)

    options = command(nightly)
    options.add_argument("--source", required=True, **source)
    options.add_argument(
        "--campaigns", help="the folder in which campaign CSV files arrive"
    )
    options.add_argument(
        "--capture",
        choices=CAPTURES,
        default="change-time",
        help="the stamp that extracts follow",
    )
    options.add_argument(
        "--through", choices=STAGES, default=STAGES[-1], help="the last stage to run"
    )
    options.add_argument(
        "--deletions",
        action="store_true",
        help="the feeds mark deletions by _operation = 'DELETE'",
    )
    options.add_argument(
        "--snapshots", action="store_true", help="also keep the customers' full history"
    )
    options.add_argument("--full-refresh", **full_refresh)

    options = command(build)
    options.add_argument("--layer", action="append", choices=LAYERS)
    options.add_argument("--model", action="append", choices=MODELS)
    options.add_argument(
        "--upstream",
        action="store_true",
        help="also build the models that the chosen ones read",
    )
    options.add_argument("--full-refresh", **full_refresh)

    command(check).add_argument("--source", **source)

    options = command(backfill)
    options.add_argument("--source", required=True, **source)
    options.add_argument(
        "--first",
        required=True,
        type=date.fromisoformat,
        help="the window's first order date",
    )
    options.add_argument(
        "--last",
        required=True,
        type=date.fromisoformat,
        help="the window's last order date",
    )

    command(report).add_argument("name", nargs="+", choices=REPORTS)

    options = command(metric)
    options.add_argument("name")
    options.add_argument("--grain", required=True, help="such as day, week or month")
    options.add_argument("--by", action="append", default=[], metavar="DIMENSION")
    options.add_argument("--rows", type=int, default=200, help="how many rows to print")

    options = command(audit)
    options.add_argument("name", nargs="+", choices=AUDITS)
    options.add_argument(
        "--source",
        help="audit the feeds in this folder instead of the rows that have landed",
    )

    options = command(sql)
    options.add_argument("query", help="such as 'SELECT count(*) FROM fct_orders'")
    options.add_argument("--rows", type=int, default=50, help="how many rows to print")
    options.add_argument(
        "--save", metavar="NAME", help="store the whole result as reports/NAME"
    )

    command(status)

    options = command(seed)
    options.add_argument("name")
    options.add_argument("folder")
    options.add_argument(
        "--columns",
        help="names and types, such as 'code string, rate decimal(6,4), since date'",
    )
    options.add_argument(
        "--by-name",
        action="store_true",
        help="take each file's columns from its header",
    )

    command(archive).add_argument("--hot-days", type=int, default=HOT_TIER_DAYS)

    command(compact)
    command(unused)

    options = command(stream)
    options.add_argument("job", choices=["campaigns", "order-lines", *FEED_STREAMS])
    pairing = options.add_argument_group(
        "order-lines", "These cannot change once the stream has run."
    )
    pairing.add_argument(
        "--groups",
        type=int,
        default=orders.JOIN_BUCKETS,
        help="ways to split each order's lines",
    )
    pairing.add_argument(
        "--hot-orders",
        type=int,
        nargs="+",
        default=(),
        metavar="ID",
        help="orders to split widely",
    )
    options.add_argument(
        "--inbox",
        required=True,
        help="holds the campaign files, or one Parquet folder per feed",
    )
    options.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute' (default: catch up once)",
    )
    return root


def main(argv: Sequence[str] | None = None) -> int:
    arguments = build_parser()
    args = arguments.parse_args(argv)
    try:
        settings = Settings.parse(args.set)
    except ValueError as refusal:
        arguments.error(str(refusal))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        passed = args.run(Warehouse(build_session(), args.warehouse, settings), args)
    except (
        AnalysisException,
        FileNotFoundError,
        SchemaChangeError,
        UndeclaredError,
    ) as refusal:
        log.error("%s", refusal)
        return 2
    except Exception:
        log.exception("the job stopped; it is safe to run it again")
        return 2
    return 1 if passed is False else 0


def _read_feeds(
    warehouse: Warehouse, source: str | None, deletions: bool = False
) -> dict[Entity, DataFrame]:
    return (
        {
            entity: Dataset(warehouse.spark, source).feed(entity, deletions)
            for entity in ENTITIES
        }
        if source
        else {}
    )


def _publish(
    publish: Callable[[Stored, str], Table], stored: Stored, names: list[str]
) -> None:
    for table in run_in_parallel(
        stored.warehouse.spark, lambda name: publish(stored, name), dict.fromkeys(names)
    ):
        print(table.path)
        table.read().show(10, truncate=False)


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def _show(frame: DataFrame, rows: int = 200) -> None:
    frame.orderBy(*frame.columns[:3]).show(rows, truncate=False)
