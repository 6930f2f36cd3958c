"""Run the ingest, the warehouse load, the view deployment, a report or a stream from the command line."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.analytics import listings
from tillhouse.analytics import queries as analytics
from tillhouse.baskets import queries as baskets
from tillhouse.history import queries as history
from tillhouse.history.retention import purge_inactive_customers
from tillhouse.models import queries as models
from tillhouse.plans import compaction, ingest, load, refresh, view_queries, views
from tillhouse.quality import queries as quality
from tillhouse.session import build_session
from tillhouse.sinks.jdbc import JdbcWarehouse
from tillhouse.sinks.lake import DEFAULT_CHUNK_ROWS, Lake
from tillhouse.sinks.named_chunks import ChunkStore
from tillhouse.sinks.versioned_tables import VersionedTables
from tillhouse.sinks.warehouse import CatalogWarehouse, Warehouse
from tillhouse.sources import scan_pages
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.result_pages import read_result_file
from tillhouse.streaming import feeds, summaries
from tillhouse.streaming.ingest import CurrentSnapshots, PageIngest
from tillhouse.streaming.job import read_parquet_stream

# Credentials come from the environment, so that they do not show up in process listings.
JDBC_CREDENTIAL_ENV_VARS = {
    "user": "TILLHOUSE_JDBC_USER",
    "password": "TILLHOUSE_JDBC_PASSWORD",
}

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (view_queries, analytics, listings, baskets, quality, history, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

DUMP_READERS = {
    "pages": scan_pages.read_page_files,
    "items": scan_pages.read_item_files,
}

# Job name -> (job class, streaming sources, static sources).
STREAMS = {
    "ingest": (PageIngest, ["pages"], []),
    "current-snapshots": (CurrentSnapshots, ["pages"], []),
    "order-products": (feeds.OrderProducts, ["orders"], []),
    "invoice-matches": (feeds.InvoiceMatches, ["orders", "billing"], []),
    "price-alerts": (feeds.PriceAlerts, ["orders"], ["products"]),
    "product-totals": (summaries.ProductTotals, ["orders"], []),
    "billing-status": (summaries.BillingStatus, ["billing"], []),
    "low-stock": (summaries.LowStockList, ["inventory"], []),
    "sales-windows": (summaries.SalesWindows, ["reports"], []),
}
STREAM_SCHEMAS = {**schemas.SOURCES, "pages": schemas.SCAN_PAGES}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status, which is 1 if a table failed to load or a purge left files."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    return args.run(spark or build_session(f"tillhouse {args.command}"), args) or 0


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    write = (
        partial(ingest.publish_newest, roll_back=args.roll_back)
        if args.current
        else ingest.ingest_scans
    )
    write(
        _read_pages(spark, args),
        Lake(spark, args.lake, args.chunk_rows),
        time_formats=args.time_format,
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    findings = ChunkStore(spark, args.lake).repair(spark.read.parquet(args.pages))
    findings.groupBy("finding").count().show()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    catalog = Catalog(spark, args.database)
    for source in schemas.SOURCES:
        compaction.compact(
            catalog, schemas.get_catalog_table_name(source), args.folder, args.file_rows
        )


def _purge(spark: SparkSession, args: argparse.Namespace) -> int:
    undeleted_folders = purge_inactive_customers(
        VersionedTables(spark, args.folder), args.cutoff
    )
    for folder in undeleted_folders:
        print(folder)
    return int(bool(undeleted_folders))


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = _create_warehouse(spark, args)
    targets = _resolve_targets(args)
    if args.lake:
        catalog = Catalog(spark)
        refresh.register_lake(Lake(spark, args.lake), catalog)
        results = refresh.load_from_lake(catalog, warehouse, targets)
    elif args.result_pages:
        results = load.load_from_result_pages(
            spark.read.parquet(args.result_pages), warehouse, targets
        )
    elif args.result_files:
        folder = args.result_files
        results = load.load_warehouse(
            lambda source: read_result_file(spark, f"{folder}/{source}"),
            warehouse,
            targets,
        )
    else:
        results = load.load_from_catalog(
            Catalog(spark, args.database), warehouse, targets
        )
    return _show_results(spark, results)


def _views(spark: SparkSession, args: argparse.Namespace) -> None:
    catalog = Catalog(spark, args.database)
    if args.lake:
        refresh.register_lake(Lake(spark, args.lake), catalog)
    else:
        catalog.register_sources(args.data)
    views.deploy_views(catalog)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    results = refresh.refresh_all(
        _read_pages(spark, args),
        Lake(spark, args.lake, args.chunk_rows),
        Catalog(spark, args.database),
        _create_warehouse(spark, args),
        _resolve_targets(args),
        args.time_format,
    )
    return _show_results(spark, results)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    result = REPORTS[args.name](spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=40)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job_class, streaming_sources, static_sources = STREAMS[args.name]
    sources = streaming_sources + static_sources
    if len(args.inputs) != len(sources):
        raise SystemExit(f"{args.name} takes one input each for: {', '.join(sources)}")
    paths = dict(zip(sources, args.inputs, strict=True))
    stream_dfs = [
        read_parquet_stream(spark, paths[source], STREAM_SCHEMAS[source])
        for source in streaming_sources
    ]
    static_dfs = [spark.read.parquet(paths[source]) for source in static_sources]
    job_kwargs = (
        {"time_formats": args.time_format} if issubclass(job_class, PageIngest) else {}
    )
    job_class(spark, args.folder, **job_kwargs).start(
        *stream_dfs, *static_dfs, interval=args.every
    ).awaitTermination()


def _read_pages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.format in DUMP_READERS:
        if not args.table or args.scan is None:
            raise SystemExit(f"--format {args.format} needs --table and --scan")
        return DUMP_READERS[args.format](spark, args.pages, args.table, args.scan)
    pages = spark.read.parquet(args.pages)
    if args.scan is not None:
        pages = pages.filter(pages["scan_no"] == args.scan)
    return scan_pages.filter_pages(pages, args.table) if args.table else pages


def _resolve_targets(args: argparse.Namespace) -> Sequence[schemas.Target]:
    targets = map(schemas.keyed, schemas.TARGETS) if args.keyed else schemas.TARGETS
    return [replace(target, strict=args.strict) for target in targets]


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    if args.warehouse.startswith("jdbc:"):
        credentials = {
            key: os.environ[name]
            for key, name in JDBC_CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        warehouse = JdbcWarehouse(spark, args.warehouse, args.log, credentials)
    else:
        warehouse = CatalogWarehouse(Catalog(spark, args.warehouse), args.log)
    for target in schemas.TARGETS if args.create_tables else ():
        warehouse.create(target)
    return warehouse


def _show_results(spark: SparkSession, results: list[load.LoadResult]) -> int:
    load.results_to_dataframe(spark, results).show(truncate=80)
    return int(any(result.status == "failed" for result in results))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, run: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        cmd.set_defaults(run=run)
        return cmd

    scan_opts = argparse.ArgumentParser(add_help=False)
    scan_opts.add_argument("--pages", required=True, help="the saved scans")
    scan_opts.add_argument(
        "--format",
        choices=["parquet", *DUMP_READERS],
        default="parquet",
        help="a Parquet table of pages, or JSON files with one page or one exported item per line",
    )
    scan_opts.add_argument("--table", help="only this table")
    scan_opts.add_argument("--scan", type=int, help="only this scan")
    scan_opts.add_argument("--lake", required=True, help="the lake's root folder")
    scan_opts.add_argument(
        "--chunk-rows",
        type=int,
        default=DEFAULT_CHUNK_ROWS,
        help="the most lines in one file",
    )
    scan_opts.add_argument(
        "--time-format",
        action="append",
        default=[],
        help="another pattern for created_at",
    )

    load_opts = argparse.ArgumentParser(add_help=False)
    load_opts.add_argument(
        "--warehouse",
        required=True,
        help="a JDBC URL, or a database in Spark's catalog",
    )
    load_opts.add_argument(
        "--log", required=True, help="the folder for rejected, flagged and refused rows"
    )
    load_opts.add_argument(
        "--create-tables",
        action="store_true",
        help="create warehouse tables that do not exist",
    )
    load_opts.add_argument(
        "--keyed",
        action="store_true",
        help="load each key only once, so that reruns are safe",
    )
    load_opts.add_argument(
        "--strict",
        action="store_true",
        help="load nothing into a table that has a rejected row",
    )

    cmd = add_command("ingest", _ingest, "Snapshot scans into the lake", scan_opts)
    cmd.add_argument(
        "--current",
        action="store_true",
        help="replace the current folders instead of archiving",
    )
    cmd.add_argument(
        "--roll-back",
        action="store_true",
        help="with --current, allow going back to an older scan",
    )

    cmd = add_command(
        "repair", _repair, "Fill or mend a lake of one predictably named chunk per page"
    )
    cmd.add_argument("--pages", required=True, help="the Parquet table of saved scans")
    cmd.add_argument(
        "--lake",
        required=True,
        help="the chunks' root folder, as an absolute path or a URL",
    )

    cmd = add_command(
        "compact", _compact, "Rewrite the registered lake tables as a few Parquet files"
    )
    cmd.add_argument(
        "--database", required=True, help="where the tables are registered"
    )
    cmd.add_argument("--folder", required=True, help="where to put the Parquet files")
    cmd.add_argument(
        "--file-rows",
        type=int,
        default=compaction.DEFAULT_FILE_ROWS,
        help="rows in one file, roughly",
    )

    cmd = add_command(
        "purge",
        _purge,
        "Erase inactive customers, and print the old folders that are left to delete",
    )
    cmd.add_argument(
        "--folder",
        required=True,
        help="where the tables orders, billing and bridge are stored",
    )
    cmd.add_argument(
        "--cutoff",
        required=True,
        type=date.fromisoformat,
        help="whoever ordered since this day stays",
    )

    source_group = add_command(
        "load", _load, "Load the six warehouse tables", load_opts
    ).add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--database", help="from the nested tables in this database"
    )
    source_group.add_argument("--lake", help="from the current folders of this lake")
    source_group.add_argument(
        "--result-pages", help="from this Parquet table of paged CSV results"
    )
    source_group.add_argument(
        "--result-files", help="from CSV files, in one subfolder per source"
    )

    cmd = add_command(
        "views", _views, "Register the nested tables and deploy the five views"
    )
    cmd.add_argument(
        "--database", required=True, help="where to store tables and views"
    )
    source_group = cmd.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--lake", help="over the current folders of this lake")
    source_group.add_argument(
        "--data", help="over the Parquet tables of this data folder"
    )

    cmd = add_command(
        "refresh",
        _refresh,
        "Publish the newest scans, deploy the views and load",
        scan_opts,
        load_opts,
    )
    cmd.add_argument(
        "--database", required=True, help="where to store tables and views"
    )

    cmd = add_command(
        "report", _report, "Run a report, audit or model over a data folder"
    )
    cmd.add_argument(
        "name", choices=sorted(REPORTS), metavar="NAME", help="one of: %(choices)s"
    )
    cmd.add_argument("--data", required=True, help="the data folder")
    cmd.add_argument(
        "--out",
        help="write the result to this new Parquet folder instead of showing its start",
    )

    cmd = add_command(
        "stream", _stream, "Run a streaming job over arriving Parquet files"
    )
    cmd.add_argument("name", choices=STREAMS)
    cmd.add_argument(
        "inputs",
        nargs="+",
        help="the folders that files arrive in, then any fixed table",
    )
    cmd.add_argument(
        "--folder", required=True, help="where the job keeps its progress and its table"
    )
    cmd.add_argument(
        "--every",
        help="keep running, with this interval, instead of stopping when caught up",
    )
    cmd.add_argument(
        "--time-format",
        action="append",
        default=[],
        help="for pages, another pattern for created_at",
    )
    return parser
