"""Load the warehouse: flatten each source, log data quality issues, append valid rows and report row counts."""

import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when, zeroifnull

from tillhouse import schemas
from tillhouse.operators.constraints import stored_for_checking
from tillhouse.operators.frames import literal_table, union_all
from tillhouse.plans.flatten import flatten, struct_with_parsed_field
from tillhouse.schemas import TARGETS, Target
from tillhouse.session import run_concurrently
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources import result_pages
from tillhouse.sources.catalog import Catalog
from tillhouse.storage import Storage
from tillhouse.workspace import get_shared_folder, unique_name

log = logging.getLogger(__name__)

# The column summed to compute each table's control total.
CONTROL_COLUMNS = {
    schemas.REPORTS.name: "total_sales",
    schemas.BILLING.name: "amount",
    schemas.INVENTORY.name: "stock_available",
    schemas.PRODUCTS.name: "price",
}


@dataclass(frozen=True)
class LoadResult:
    """Status and row counts for one table load. For the order-to-product bridge table, `rows_read` counts items."""

    target: str
    # 'loaded', 'skipped' (no rows to append) or 'failed'.
    status: str
    rows_read: int = 0
    rows_loaded: int = 0
    # Rows that could not be flattened.
    rows_rejected: int = 0
    # Rows that were flattened with a warning.
    rows_flagged: int = 0
    # Flattened rows that violated the table's constraints.
    rows_refused: int = 0
    message: str | None = None


def load_warehouse(
    read_source: Callable[[str], DataFrame],
    warehouse: Warehouse,
    targets: Iterable[Target] = TARGETS,
) -> list[LoadResult]:
    """Load all targets concurrently. A failure is reported in that target's result and does not stop the others.

    `read_source` returns the DataFrame for a source name and is called once per source. A target with foreign keys,
    whether declared on the target or defined on its warehouse table, is loaded after the targets it references.
    """
    targets = list(targets)

    def try_read_source(source: str) -> DataFrame | Exception:
        try:
            return read_source(source)
        except Exception as error:
            return error

    source_names = list(dict.fromkeys(target.source for target in targets))
    sources = dict(
        zip(
            source_names,
            run_concurrently(warehouse.spark, try_read_source, source_names),
            strict=True,
        )
    )

    def try_load_target(target: Target) -> LoadResult:
        source = sources[target.source]
        if isinstance(source, Exception):
            return _failed_load_result(target, source)
        try:
            return load_target(source, target, warehouse)
        except Exception as error:
            return _failed_load_result(target, error)

    results = {}
    for level in _group_by_dependency_level(targets, warehouse):
        results |= {
            result.target: result
            for result in run_concurrently(warehouse.spark, try_load_target, level)
        }
    return [results[target.name] for target in targets]


def _group_by_dependency_level(
    targets: list[Target], warehouse: Warehouse
) -> Iterator[list[Target]]:
    """Yield groups of targets in topological order, so each group depends only on earlier groups."""
    targets_by_name = {target.name.lower(): target for target in targets}

    def get_parent_names(target: Target) -> set[str]:
        try:
            foreign_keys = warehouse.constraints(target).references
        except Exception:
            # The same error is raised and reported when this target is loaded.
            return set()
        parent_names = {
            foreign_key.parent.rpartition(".")[2].strip('"`').lower()
            for foreign_key in foreign_keys
        }
        return parent_names & targets_by_name.keys() - {target.name.lower()}

    sorter = TopologicalSorter(
        {name: get_parent_names(target) for name, target in targets_by_name.items()}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        yield [targets_by_name[name] for name in ready]
        sorter.done(*ready)


def _failed_load_result(target: Target, error: Exception) -> LoadResult:
    log.error("Loading %s failed: %s", target.name, error)
    return LoadResult(target.name, "failed", message=f"{type(error).__name__}: {error}")


def load_target(
    source_df: DataFrame, target: Target, warehouse: Warehouse
) -> LoadResult:
    """Load one target table.

    Key validation requires materialised rows, so a keyed target scans its source once and reuses that copy. Targets
    without keys, and those with `distinct` set, scan the source twice instead of caching it: once to count rows and
    log issues, and once to append, reading only the target's columns. Use `parsed_once` for sources that are
    expensive to parse.
    """
    is_rejected = col("rejection").isNotNull()
    reason = coalesce("rejection", "warning")
    record_json = to_json("record", {"ignoreNullFields": "false", "timeZone": "UTC"})
    flattened_df = flatten(source_df, target).withColumn(
        "record", when(reason.isNotNull(), record_json)
    )

    observation = Observation()
    observed_df = flattened_df.observe(
        observation,
        F.count("*").alias("read"),
        F.count("rejection").alias("rejected"),
        F.count("warning").alias("flagged"),
    )
    if target.constraints and target.constraints.all_keys() and not target.distinct:
        flattened_df = observed_df = stored_for_checking(observed_df)
    issues_df = observed_df.filter(reason.isNotNull()).select(
        when(is_rejected, "rejected").otherwise("flagged").alias("outcome"),
        reason.alias("reason"),
        "record",
    )
    warehouse.log_issues(target.name, issues_df)
    counts = observation.get
    if target.strict and counts["rejected"]:
        raise ValueError(
            f"{counts['rejected']} rows were rejected, and {target.name} takes all rows or none"
        )

    valid_df = flattened_df.filter(~is_rejected).drop("rejection", "warning", "record")
    output_df = valid_df.distinct() if target.distinct else valid_df
    is_empty = counts["read"] == counts["rejected"]
    loaded_count, refused_count = warehouse.load(
        target, output_df, is_empty, is_distinct=target.distinct
    )
    return LoadResult(
        target=target.name,
        status="loaded" if loaded_count else "skipped",
        rows_read=counts["read"],
        rows_loaded=loaded_count,
        rows_rejected=counts["rejected"],
        rows_flagged=counts["flagged"],
        rows_refused=refused_count,
        message=None if loaded_count else "Nothing to load",
    )


def load_from_catalog(
    catalog: Catalog, warehouse: Warehouse, targets: Iterable[Target] = TARGETS
) -> list[LoadResult]:
    """Load the warehouse from the nested tables registered in the catalog."""
    return load_warehouse(
        lambda source: catalog.table(schemas.get_catalog_table_name(source)),
        warehouse,
        targets,
    )


def load_from_result_pages(
    pages_df: DataFrame, warehouse: Warehouse, targets: Iterable[Target] = TARGETS
) -> list[LoadResult]:
    """Load the warehouse from paginated text results, splitting pages and parsing nested text in a single pass.

    Pages of a query without a header cannot be loaded. They are logged in full as issues under `result_pages`.
    """
    with parsed_once(pages_df.sparkSession) as materialise:
        records_df, _ = run_concurrently(
            pages_df.sparkSession,
            lambda task: task(),
            [
                lambda: materialise(_parse_page_records(pages_df), "source_table"),
                lambda: _log_headerless_pages(pages_df, warehouse),
            ],
        )
        return load_warehouse(
            lambda source: records_df.filter(col("source_table") == source).select(
                f"{source}.*"
            ),
            warehouse,
            targets,
        )


def _parse_page_records(pages_df: DataFrame) -> DataFrame:
    """Return one row per record, with its `source_table` and its values in a struct column named after that source."""

    def build_source_struct(source: str) -> Column:
        record = result_pages.record_to_struct(schemas.SOURCES[source].names)
        return when(
            col("source_table") == source, struct_with_parsed_field(record, source)
        ).alias(source)

    return result_pages.parse_records(pages_df).select(
        "source_table", *map(build_source_struct, schemas.SOURCES)
    )


def _log_headerless_pages(pages_df: DataFrame, warehouse: Warehouse) -> None:
    headerless_df = result_pages.find_pages_without_header(pages_df)
    if count := headerless_df.count():
        log.warning(
            "%d result pages belong to queries without a header, and are not loaded",
            count,
        )
        issue_columns = lit("rejected").alias("outcome"), lit("no_header").alias(
            "reason"
        )
        warehouse.log_issues(
            "result_pages",
            headerless_df.select(*issue_columns, to_json(struct("*")).alias("record")),
        )


@contextmanager
def parsed_once(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that materialises a DataFrame as Parquet, optionally partitioned, until the context exits."""
    storage = Storage(spark, get_shared_folder(spark))
    with storage.staging() as staging_dir:

        def materialise(df: DataFrame, *partition_by: str) -> DataFrame:
            url = storage.url(f"{staging_dir}/{unique_name('rows')}")
            df.write.partitionBy(*partition_by).parquet(url)
            return spark.read.schema(df.schema).parquet(url)

        yield materialise


def raise_on_failure(results: Iterable[LoadResult]) -> None:
    """Raise if any load failed, for callers that must not continue with a partially loaded warehouse."""
    failures = [
        f"{result.target} ({result.message})"
        for result in results
        if result.status == "failed"
    ]
    if failures:
        raise RuntimeError(f"Could not load {'; '.join(failures)}")


def results_to_dataframe(
    spark: SparkSession, results: Iterable[LoadResult]
) -> DataFrame:
    return literal_table(
        spark,
        map(astuple, results),
        "target string, status string, rows_read bigint, rows_loaded bigint, rows_rejected bigint,"
        " rows_flagged bigint, rows_refused bigint, message string",
    )


def compute_control_totals(
    warehouse: Warehouse, targets: Iterable[Target] = TARGETS
) -> DataFrame:
    """Return each warehouse table's row count and control total, for reconciling a load."""

    def compute_table_totals(target: Target) -> DataFrame:
        column = CONTROL_COLUMNS.get(target.name)
        total = zeroifnull(F.sum(column)) if column else lit(None)
        return warehouse.read(target.name).select(
            lit(target.name).alias("target"),
            F.count("*").alias("rows_loaded"),
            total.cast("double").alias("total"),
        )

    return union_all(map(compute_table_totals, targets))
