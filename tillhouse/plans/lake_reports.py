"""Reports on the data ingested into the lake."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    count,
    from_json,
    inline,
    lit,
    map_entries,
    map_filter,
    regexp_extract_all,
    schema_of_variant,
    size,
    struct,
    substring,
    transform,
    unix_millis,
    when,
)

from tillhouse.functions.columns import let
from tillhouse.functions.items import items_total
from tillhouse.lake_format import EXACT_FIELD, UNFLATTENED_FIELD, from_stored_name
from tillhouse.operators.frames import literal_table
from tillhouse.plans.lake_lines import PAYLOAD_KEY
from tillhouse.schemas import CREATED_AT
from tillhouse.sinks.lake import DOCUMENTS, PAYLOADS, Lake
from tillhouse.sources.scan_pages import SNAPSHOT_KEY, id_attribute_name

_MEMBERS_TYPE = "map<string,variant>"


def build_snapshot_report(lake: Lake) -> DataFrame:
    """Return one row per completed scan, with its manifest metadata and the actual line count of its files."""
    manifests_df = literal_table(
        lake.scans.spark,
        [
            (
                manifest["source_table"],
                manifest["scan_no"],
                manifest["page_count"],
                manifest["bad_pages"],
                manifest["payload_columns"] is not None,
                ",".join(manifest["columns"]),
                manifest["files"],
                manifest["run_id"],
            )
            for manifest in lake.scans.manifests()
        ],
        "source_table string, scan_no int, page_count bigint, bad_pages bigint,"
        " payload_split boolean, column_names string, file_count bigint, run_id string",
    )
    row_counts_df = (
        lake.scans.read_lines(DOCUMENTS)
        .groupBy(*SNAPSHOT_KEY)
        .agg(count("*").alias("rows_written"))
    )
    return manifests_df.join(row_counts_df, SNAPSHOT_KEY, "left").fillna(
        {"rows_written": 0}
    )


def unpivot_payloads(lake: Lake) -> DataFrame:
    """Unpivot every scan's payload side table to one row per non-null cell, since their schemas differ."""

    def unpivot_row(row: Column, lossless_values: Column) -> Column:
        key = _scalar_text(
            coalesce(lossless_values[PAYLOAD_KEY], row[PAYLOAD_KEY]), "BOO"
        )
        return transform(
            map_entries(
                map_filter(
                    row,
                    lambda name, _: ~name.isin(
                        PAYLOAD_KEY, UNFLATTENED_FIELD, EXACT_FIELD
                    ),
                )
            ),
            lambda entry: struct(
                key.alias(PAYLOAD_KEY),
                from_stored_name(entry["key"]).alias("column_name"),
                coalesce(
                    _scalar_text(lossless_values[entry["key"]]),
                    _scalar_text(entry["value"]),
                ).alias("value_text"),
                array_size(entry["value"].try_cast("array<variant>")).alias(
                    "list_size"
                ),
            ),
        )

    cells = let(
        from_json("line", _MEMBERS_TYPE),
        lambda row: let(
            row[EXACT_FIELD].cast(_MEMBERS_TYPE), partial(unpivot_row, row)
        ),
    )
    return (
        lake.scans.read_lines(PAYLOADS)
        .select(*SNAPSHOT_KEY, inline(cells))
        .dropna(how="all", subset=["value_text", "list_size"])
    )


def summarise_chunks(chunks_df: DataFrame) -> DataFrame:
    """Replace each chunk's `source_table` and `content` with its `line_count` and its `document_ids` in line order."""
    lines = regexp_extract_all(col("content").cast("string"), lit(r"[^\n]++"), 0)

    def extract_document_id(document: Column) -> Column:
        lossless_values = document[EXACT_FIELD].cast(_MEMBERS_TYPE)
        return _scalar_text(
            coalesce(
                lossless_values[id_attribute_name()], document[id_attribute_name()]
            ),
            "BOO",
        )

    document_ids = transform(
        lines, lambda line: let(from_json(line, _MEMBERS_TYPE), extract_document_id)
    )
    summary_columns = {
        "line_count": array_size(lines).cast("long"),
        "document_ids": array_join(document_ids, ","),
    }
    return chunks_df.withColumns(summary_columns).drop("source_table", "content")


def summarise_tenants(df: DataFrame, source: str) -> DataFrame:
    """Return per-tenant control totals for detecting row changes in a nested table, plus the table's file count."""
    amount_by_source = {
        "reports": col("data.total_sales"),
        "billing": col("payment_details.amount"),
        "inventory": col("stock_available"),
        "orders": when(
            size(array_compact("items.price")) > 0, items_total(col("items"))
        ),
        "products": col("price"),
    }
    created_millis = (
        unix_millis(CREATED_AT) if CREATED_AT in df.columns else lit(None).cast("long")
    )
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .groupBy(lit(source).alias("source_table"), "tenant_id")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            F.sum(amount_by_source[source] * col("copies"))
            .cast("double")
            .alias("total"),
            F.max(created_millis).alias("latest_ms"),
        )
        .withColumn("file_count", lit(len(df.inputFiles())).cast("long"))
    )


def _scalar_text(value: Column, *excluded_types: str) -> Column:
    type_prefix = substring(schema_of_variant(value), 1, 3)
    return when(~type_prefix.isin("ARR", "OBJ", *excluded_types), value.cast("string"))
