"""End-to-end refresh of the lake, catalog, views and warehouse from the latest scans."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tillhouse.plans.ingest import publish_newest
from tillhouse.plans.load import LoadResult, load_warehouse, parsed_once
from tillhouse.plans.views import deploy_views
from tillhouse.schemas import SOURCES, TARGETS, Target, get_catalog_table_name
from tillhouse.session import run_concurrently
from tillhouse.sinks.lake import Lake
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.catalog import Catalog


def register_lake(
    lake: Lake, catalog: Catalog, sources: Iterable[str] = SOURCES
) -> None:
    """Register each source's current folder as a nested table. Unpublished sources are registered as empty tables."""

    def register_source(source: str) -> None:
        catalog.register_lake_folder(
            get_catalog_table_name(source),
            lake.current.reserve(source),
            SOURCES[source],
        )

    run_concurrently(catalog.spark, register_source, sources)


def load_from_lake(
    catalog: Catalog, warehouse: Warehouse, targets: Iterable[Target] = TARGETS
) -> list[LoadResult]:
    """Load the warehouse from registered lake folders. Rows with malformed numbers are rejected, not defaulted to 0."""
    with parsed_once(catalog.spark) as materialise:
        return load_warehouse(
            lambda source: materialise(
                catalog.unparsed_table(get_catalog_table_name(source))
            ),
            warehouse,
            targets,
        )


def refresh_all(
    pages_df: DataFrame,
    lake: Lake,
    catalog: Catalog,
    warehouse: Warehouse,
    targets: Iterable[Target] = TARGETS,
    time_formats: Sequence[str] = (),
) -> list[LoadResult]:
    """Publish each table's latest scan, register it, deploy the views over it and append it to the warehouse."""
    publish_newest(pages_df, lake, time_formats=time_formats)
    register_lake(lake, catalog)
    deploy_views(catalog)
    return load_from_lake(catalog, warehouse, targets)
