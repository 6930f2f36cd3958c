"""Detect document changes, schema drift and price changes between consecutive full scans.

Window partitions hold one row per scan of a key, so they stay small even if the key has many duplicates in a scan.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_set,
    create_map,
    explode,
    inline,
    lag,
    lead,
    lit,
    map_keys,
    nullif,
    struct,
    when,
)

from tillhouse.functions import tagged
from tillhouse.functions.columns import join_sorted
from tillhouse.functions.numbers import to_double
from tillhouse.operators.joins import lookup_join, materialise_for_lookup
from tillhouse.sources.scan_pages import (
    SNAPSHOT_KEY,
    extract_attribute_text,
    documents,
    get_latest_documents,
    get_adjacent_scans,
    filter_pages,
)


def build_change_feed(pages: DataFrame) -> DataFrame:
    """Return the documents added, removed or changed in each scan, with the names of the changed attributes."""
    window = _key_history_window()
    versions = _with_neighbouring_scans(
        get_latest_documents(pages, document=col("document")), pages
    ).withColumns(
        {
            "was_there": lag("scan_no").over(window).eqNullSafe(col("previous_scan")),
            "stays": lead("scan_no").over(window).eqNullSafe(col("next_scan")),
            "before": lag("document").over(window),
        }
    )

    def make_event(
        scan_column: str, change_type: str, attributes: Column | None = None
    ) -> Column:
        return struct(
            col(scan_column).alias("scan_no"),
            lit(change_type).alias("change_type"),
            lit(attributes).cast("string").alias("attributes"),
        )

    changed_attributes = _changed_attributes(col("before"), col("document"))
    upsert_event = when(~col("was_there"), make_event("scan_no", "added")).when(
        col("previous_scan").isNotNull(),
        make_event("scan_no", "changed", changed_attributes),
    )
    delete_event = when(~col("stays"), make_event("next_scan", "removed"))
    return (
        versions.select(
            "source_table",
            "tenant_id",
            "document_id",
            inline(array(upsert_event, delete_event)),
        )
        .filter(col("change_type").isNotNull() & ~col("attributes").eqNullSafe(""))
        .select(*SNAPSHOT_KEY, "tenant_id", "document_id", "change_type", "attributes")
    )


def _changed_attributes(before: Column, after: Column) -> Column:
    names = array_union(map_keys(before), map_keys(after))
    return join_sorted(
        F.filter(names, lambda name: ~tagged.values_equal(before[name], after[name]))
    )


def detect_schema_drift(pages: DataFrame) -> DataFrame:
    """Return the attribute paths (e.g. `items[].price`) that were added, removed or changed type between scans."""
    value = col("value")
    tag = tagged.get_tag(value)
    # Deduplicate each attribute's shapes before flattening to avoid traversing every document.
    attribute_tags = (
        documents(pages)
        .select(*SNAPSHOT_KEY, explode("document").alias("path", "value"))
        .withColumn("value", tagged.get_shape(value))
        .distinct()
        .select(
            *SNAPSHOT_KEY,
            inline(
                tagged.flatten_with_paths(
                    col("path"), value, lambda _position: lit("[]")
                )
            ),
        )
        .filter(tag != "NULL")
        .select(*SNAPSHOT_KEY, col("path").alias("attr_path"), tag.alias("tag"))
    )
    # Each scan is the "new" side when compared with the previous scan, if any, and the "old" side for the next.
    scan_by_side = create_map(
        lit("new"),
        when(col("previous_scan").isNotNull(), col("scan_no")),
        lit("old"),
        col("next_scan"),
    )

    def collect_tags(side: str) -> Column:
        tags = join_sorted(collect_set(when(col("side") == side, col("tag"))))
        return nullif(tags, lit("")).alias(f"{side}_tags")

    old_tags = col("old_tags")
    new_tags = col("new_tags")
    drift = (
        when(old_tags.isNull(), "added")
        .when(new_tags.isNull(), "removed")
        .otherwise("retyped")
    )
    return (
        _with_neighbouring_scans(attribute_tags, pages)
        .select(
            "source_table",
            "attr_path",
            "tag",
            explode(scan_by_side).alias("side", "scan_no"),
        )
        .dropna(subset=["scan_no"])
        .groupBy(*SNAPSHOT_KEY, "attr_path")
        .agg(collect_tags("old"), collect_tags("new"))
        .filter(~old_tags.eqNullSafe(new_tags))
        .select(*SNAPSHOT_KEY, "attr_path", drift.alias("drift"), old_tags, new_tags)
    )


def build_price_history(pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history with one row per product and run of consecutive scans at the same price.

    `to_scan` is the exclusive end of the run, or null if the price is still current.
    """
    product_pages = filter_pages(pages, "products")
    prices = get_latest_documents(
        product_pages, price=to_double(extract_attribute_text("price"))
    )
    window = _key_history_window()

    def is_same_run(offset: int, adjacent_scan_column: str) -> Column:
        is_adjacent = lead("scan_no", offset).over(window) == col(adjacent_scan_column)
        return (
            is_adjacent & lead("price", offset).over(window).eqNullSafe(col("price"))
        ).eqNullSafe(True)

    return (
        _with_neighbouring_scans(prices, product_pages)
        .withColumns(
            {
                "opens": ~is_same_run(-1, "previous_scan"),
                "closes": ~is_same_run(1, "next_scan"),
            }
        )
        .withColumn("from_scan", F.max(when(col("opens"), col("scan_no"))).over(window))
        .filter("closes")
        .select(
            "tenant_id",
            col("document_id").alias("product_id"),
            "from_scan",
            col("next_scan").alias("to_scan"),
            "price",
        )
    )


def _key_history_window() -> WindowSpec:
    return Window.partitionBy("source_table", "tenant_id", "document_id").orderBy(
        "scan_no"
    )


def _with_neighbouring_scans(df: DataFrame, pages: DataFrame) -> DataFrame:
    return lookup_join(
        df, materialise_for_lookup(get_adjacent_scans(pages)), SNAPSHOT_KEY, "inner"
    )
