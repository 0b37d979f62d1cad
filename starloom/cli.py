"""Load, validate and query a layered sales warehouse."""

import argparse
import functools
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starloom import schemas
from starloom.incremental.live import LiveTables
from starloom.incremental.silver import apply_updates
from starloom.plans import bronze, erasure, loads
from starloom.plans.audit import LoadError, read_audit
from starloom.quality.suite import run_checks
from starloom.registry import discover_queries
from starloom.session import build_session
from starloom.sources.extracts import Delivery
from starloom.sources.tables import TARGET_FILE_BYTES, TextTooLongError
from starloom.sources.warehouse import Warehouse
from starloom.streaming import customers, ingest, products, sales
from starloom.streaming.batches import read_feed, await_jobs

# Streaming jobs that consume a single feed.
FEED_JOBS = {
    "clean_sales": (sales.start_clean_sales, schemas.SALES_FEED),
    "fact_sales": (sales.start_fact_sales, schemas.SALES_FEED),
    "daily_revenue": (sales.start_daily_revenue, schemas.SALES_FEED),
    "quality_windows": (sales.start_quality_windows, schemas.SALES_FEED),
    "latest_customers": (customers.start_latest_customers, schemas.CUSTOMER_FEED),
    "product_versions": (products.start_product_versions, schemas.PRODUCT_FEED),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if it is incomplete or a quality check fails."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except (LoadError, FileNotFoundError, TextTooLongError) as error:
        print(error, file=sys.stderr)
        return 1


def _run_init(options: Namespace) -> None:
    """Create the bronze, silver and gold layers with empty tables."""
    _warehouse(options).create(options.reset)


def _run_load(options: Namespace) -> None:
    """Load extract files through bronze and silver, then publish the star schema."""
    loads.load_warehouse(
        _warehouse(options),
        _build_source(options),
        options.as_of,
        options.max_rejects,
        options.strict,
    )


def _run_bronze(options: Namespace) -> None:
    """Refresh the bronze tables from extract files."""
    bronze.load_bronze(_warehouse(options), _build_source(options), options.max_rejects)


def _run_delivery(options: Namespace) -> None:
    """Refresh only the named bronze tables from their own paths, avoiding accidental truncation."""
    table_paths = dict(options.file)
    bronze.load_delivery(
        _warehouse(options), options.source, table_paths, options.max_rejects
    )


def _silver(options: Namespace) -> None:
    """Refresh the silver tables from bronze."""
    loads.load_silver(
        _warehouse(options), options.as_of, options.strict, options.resume
    )


def _run_gold(options: Namespace) -> None:
    """Publish the star schema from silver or from the live tables."""
    if options.live:
        LiveTables(_warehouse(options)).publish()
    else:
        loads.publish_gold(_warehouse(options))


def _run_checks(options: Namespace) -> int:
    """Run the data quality checks and persist the results."""
    warehouse = _warehouse(options)
    results_df = run_checks(warehouse, warehouse.bronze, warehouse.silver)
    results_df.show(truncate=False)
    return 0 if results_df.filter("NOT passed").isEmpty() else 1


def _show_audit(options: Namespace) -> None:
    """Show the load audit log, newest first."""
    _output_result(
        read_audit(_warehouse(options)).orderBy("ended_at", ascending=False), options
    )


def _show_rejects(options: Namespace) -> None:
    """Show the rejected extract records."""
    _output_result(bronze.rejects_table(_warehouse(options)).read(), options)


def _run_compact(options: Namespace) -> None:
    """Compact the small files written by streaming and merge jobs. Stop those jobs first."""
    _warehouse(options).compact(target_bytes=options.file_bytes)


def _run_erase(options: Namespace) -> int:
    """Erase customers last active before the cutoff date, and list stale directories to delete."""
    stale_dirs = erasure.erase_inactive_customer_data(
        _warehouse(options), options.cutoff
    )
    if stale_dirs:
        print(
            "These unused folders may still hold erased rows; delete them:",
            file=sys.stderr,
        )
        print(*stale_dirs, sep="\n")
    return 1 if stale_dirs else 0


def _list_unused_folders(options: Namespace) -> None:
    """List the data directories that are no longer referenced by any table."""
    for folder in _warehouse(options).unused_folders():
        print(folder)


def _run_sql(options: Namespace) -> None:
    """Run Spark SQL against warehouse tables, such as gold.fact_sales or silver.crm_cust_info."""
    warehouse = _warehouse(options)
    warehouse.register_all()
    _output_result(warehouse.spark.sql(options.statement), options)


def _init_live_tables(options: Namespace) -> None:
    """Initialize the incrementally updated live tables from the last full load."""
    LiveTables(_warehouse(options)).start()


def _run_merge(options: Namespace) -> None:
    """Merge an update feed's Parquet records into the live tables and publish the star schema."""
    warehouse = _warehouse(options)
    updates_df = warehouse.spark.read.schema(schemas.FEEDS[options.feed]).parquet(
        options.updates
    )
    live_tables = LiveTables(warehouse)
    live_tables.apply(options.feed, updates_df)
    if options.publish:
        live_tables.publish()


def _run_update(options: Namespace) -> None:
    """Merge the inbox's feeds (one directory each) into silver and publish the star schema."""
    warehouse = _warehouse(options)
    feeds = {
        feed: warehouse.spark.read.schema(schemas.FEEDS[feed]).parquet(
            f"{options.inbox}/{feed}", recursiveFileLookup=True
        )
        for feed in options.feeds
    }
    apply_updates(warehouse, feeds)


def _run_stream(options: Namespace) -> None:
    """Run a streaming job on the files in an inbox, which has one directory per feed or table."""
    warehouse = _warehouse(options)

    def read_stream(feed_name: str) -> DataFrame:
        return read_feed(
            warehouse.spark,
            f"{options.inbox}/{feed_name}",
            feed_name,
            options.files_per_batch,
        )

    if options.job == "ingest":
        jobs = ingest.start_ingest(
            warehouse, options.inbox, options.every, options.files_per_batch
        )
    elif options.job == "new_customer_matches":
        inputs = (
            read_stream(schemas.SALES_FEED),
            read_stream(schemas.CUSTOMER_FEED),
            warehouse.silver.customers,
        )
        jobs = [customers.start_new_customer_matches(*inputs, warehouse, options.every)]
    else:
        start_job, feed_name = FEED_JOBS[options.job]
        jobs = [start_job(read_stream(feed_name), warehouse, options.every)]
    await_jobs(jobs)


def _run_query(options: Namespace) -> None:
    """Run a built-in query against a loaded warehouse or a directory of raw Parquet tables."""
    query = discover_queries()[options.name]
    if options.cutoff:
        if "cutoff" not in inspect.signature(query).parameters:
            raise SystemExit(f"{options.name} has no cutoff")
        query = functools.partial(query, cutoff=options.cutoff)
    _output_result(query(_get_session(options), options.folder), options)


def _list_queries(_options: Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name:34}{inspect.getdoc(query)}")


def _get_session(options: Namespace) -> SparkSession:
    return build_session(options.local)


def _warehouse(options: Namespace) -> Warehouse:
    return Warehouse(_get_session(options), options.warehouse, options.prefix)


def _build_source(options: Namespace) -> Delivery:
    return Delivery(options.source, dict(options.file), options.ignore_other_files)


def _output_result(result_df: DataFrame, options: Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=60)


def _parse_limit(text: str) -> int | None:
    return None if text == "any" else int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    warehouse_args, source_args, cleaning_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse_args.add_argument("warehouse", help="root folder of the warehouse")
    warehouse_args.add_argument(
        "--prefix", default="", help="put before the layers' database names"
    )
    source_args.add_argument("source", help="folder of extract files")
    source_args.add_argument(
        "--file",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "PATH"),
        help="a table's own file, folder or pattern, absolute or within the source folder",
    )
    source_args.add_argument(
        "--ignore-other-files",
        action="store_true",
        help="allow files that no table claims",
    )
    reject_args = argparse.ArgumentParser(add_help=False)
    reject_args.add_argument(
        "--max-rejects",
        type=_parse_limit,
        default=bronze.DEFAULT_MAX_REJECTS,
        help="bad lines allowed in one file, or 'any' (default: %(default)s)",
    )
    cleaning_args.add_argument(
        "--as-of", type=datetime.fromisoformat, help="run time (default: now)"
    )
    cleaning_args.add_argument(
        "--strict", action="store_true", help="stop at an impossible sales date"
    )
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    add_command("init", _run_init, warehouse_args)(
        "--reset", action="store_true", help="empty existing tables"
    )
    add_command(
        "load", _run_load, warehouse_args, source_args, reject_args, cleaning_args
    )
    add_command("bronze", _run_bronze, warehouse_args, source_args, reject_args)
    add_argument = add_command("delivery", _run_delivery, warehouse_args, reject_args)
    add_argument("source", help="folder of extract files")
    add_argument(
        "--file", nargs=2, action="append", required=True, metavar=("TABLE", "PATH")
    )
    add_argument = add_command("silver", _silver, warehouse_args, cleaning_args)
    add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that are already up to date",
    )
    add_command("gold", _run_gold, warehouse_args)(
        "--live", action="store_true", help="include the merged updates"
    )
    add_command("check", _run_checks, warehouse_args)
    add_command("audit", _show_audit, warehouse_args, output_args)
    add_command("rejects", _show_rejects, warehouse_args, output_args)
    add_argument = add_command("compact", _run_compact, warehouse_args)
    add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="size to aim for"
    )
    add_command("erase", _run_erase, warehouse_args)("cutoff", type=date.fromisoformat)
    add_argument = add_command("update", _run_update, warehouse_args)
    add_argument("inbox")
    add_argument(
        "--feeds", nargs="+", choices=schemas.FEEDS, default=list(schemas.FEEDS)
    )
    add_command("unused", _list_unused_folders, warehouse_args)
    add_command("sql", _run_sql, warehouse_args, output_args)("statement")
    add_command("go-live", _init_live_tables, warehouse_args)
    add_argument = add_command("merge", _run_merge, warehouse_args)
    add_argument("feed", choices=schemas.FEEDS)
    add_argument("updates", help="Parquet file or folder of feed records")
    add_argument(
        "--no-publish",
        dest="publish",
        action="store_false",
        help="leave that to gold --live",
    )
    add_argument = add_command("stream", _run_stream, warehouse_args)
    add_argument("job", choices=["ingest", *FEED_JOBS, "new_customer_matches"])
    add_argument("inbox")
    add_argument(
        "--every",
        help="trigger interval, such as '1 minute' (default: catch up and end)",
    )
    add_argument("--files-per-batch", type=int)
    add_argument = add_command("query", _run_query, output_args)
    add_argument("name", choices=discover_queries(), metavar="NAME")
    add_argument("folder")
    add_argument(
        "--cutoff", type=date.fromisoformat, help="the day before which a query looks"
    )
    add_command("queries", _list_queries)
    return parser
