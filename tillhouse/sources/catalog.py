"""Register data directories as SQL tables and views. Registration never reads or copies the rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillhouse import schemas
from tillhouse.functions.columns import quoted
from tillhouse.functions.numbers import DECIMAL_PATTERN, EXPONENT_OR_NON_DIGIT_PATTERN
from tillhouse.lake_format import EXACT_FIELD, stored_name
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import table_path
from tillhouse.storage import Storage
from tillhouse.workspace import get_shared_folder, unique_name


def to_sql_literal(text: str) -> str:
    """Quote and escape `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Catalog:
    """Manages tables and views in one database, or session-scoped temporary views if no database is given."""

    def __init__(
        self,
        spark: SparkSession,
        database: str | None = None,
        location: str | None = None,
    ):
        self.spark = spark
        self.database = database
        if database:
            location_clause = (
                f" LOCATION {to_sql_literal(location)}" if location else ""
            )
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(database)}{location_clause}"
            )

    @classmethod
    def for_run(cls, spark: SparkSession, prefix: str) -> "Catalog":
        """Create a uniquely named database in the shared directory to isolate a one-off run."""
        database = unique_name(prefix)
        return cls(spark, database, f"{get_shared_folder(spark)}/{database}")

    def identifier(self, name: str) -> str:
        """Return the quoted SQL identifier for `name`, qualified by the database if one is set."""
        return (
            f"{quoted(self.database)}.{quoted(name)}" if self.database else quoted(name)
        )

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.identifier(name))

    def create_view(self, name: str, query: str, comment: str | None = None) -> None:
        """Create or replace the view `name` from `query`. The result is not materialized."""
        scope = "" if self.database else "TEMPORARY "
        comment_clause = f" COMMENT {to_sql_literal(comment)}" if comment else ""
        self.spark.sql(
            f"CREATE OR REPLACE {scope}VIEW {self.identifier(name)}{comment_clause} AS {query}"
        )

    def register(
        self,
        name: str,
        path: str,
        file_format: str = "parquet",
        columns: str | None = None,
    ) -> None:
        """Register `path` as the external table `name`. The schema is inferred unless `columns` is given."""
        table = self.identifier(name)
        columns_clause = f"({columns})" if columns else ""
        # Qualify the path, since the catalog would resolve a relative one against the database location.
        storage = Storage(self.spark, path)
        definition = f"{table} {columns_clause} USING {file_format} OPTIONS (path {to_sql_literal(storage.root)})"
        if not self.database:
            self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {definition}")
            return
        if self.spark.catalog.tableExists(table):
            # Dropping an external table only removes metadata; dropping a managed one would delete its data.
            if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(f"{table} exists and is not an external table")
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.sql(f"CREATE TABLE {definition}")
        if storage.glob("*=*"):
            # A partitioned table appears empty until its partitions are registered in the catalog.
            self.spark.catalog.recoverPartitions(table)

    def register_source(self, data_dir: str, source: str) -> None:
        """Register one nested source table in `data_dir` under its catalog name."""
        name = schemas.get_catalog_table_name(source)
        self.register(name, table_path(data_dir, name))

    def register_sources(self, data_dir: str) -> None:
        """Register all five nested source tables in `data_dir`."""
        run_concurrently(
            self.spark,
            lambda source: self.register_source(data_dir, source),
            schemas.SOURCES,
        )

    def register_lake_folder(self, name: str, path: str, schema: StructType) -> None:
        """Register a JSON Lines directory as `name`, with the nested types declared in `schema`.

        The files are registered as `<name>_files` with variant columns, and `name` is a view that casts them.
        `<name>_unparsed` keeps numbers as raw strings, so that a load can distinguish malformed from missing values.
        """
        self.register(f"{name}_files", path, "json", build_read_schema(schema))
        subquery = f"(SELECT {', '.join(build_exact_value_exprs(schema))} FROM {self.identifier(f'{name}_files')})"
        for view, parse_numbers in ((name, True), (f"{name}_unparsed", False)):
            self.create_view(
                view,
                f"SELECT {', '.join(build_cast_exprs(schema, parse_numbers))} FROM {subquery}",
            )

    def unparsed_table(self, name: str) -> DataFrame:
        """Read a registered lake directory with its numbers left as strings."""
        return self.table(f"{name}_unparsed")

    def refresh_lake_folder(self, name: str) -> None:
        """Invalidate the cached file listing of a registered lake directory after it is republished."""
        self.spark.catalog.refreshTable(self.identifier(f"{name}_files"))


def build_read_schema(schema: StructType) -> str:
    """Build the DDL schema for reading lake files: a variant per top-level column, plus the map of exact values."""
    return f"{_build_variant_schema(map(stored_name, schema.names))}, {EXACT_FIELD} map<string,variant>"


def build_exact_value_exprs(schema: StructType) -> list[str]:
    """Build SQL expressions that resolve each column's exact value. Structs are unpacked here, once per row."""

    def build_field_expr(field: StructField) -> str:
        name = stored_name(field.name)
        value_expr = f"coalesce({EXACT_FIELD}[{to_sql_literal(name)}], {quoted(name)})"
        return (
            _members(value_expr, field.dataType)
            if isinstance(field.dataType, StructType)
            else value_expr
        )

    return [f"{build_field_expr(field)} AS {quoted(field.name)}" for field in schema]


def cast_to_schema(
    raw_df: DataFrame,
    schema: StructType,
    *passthrough_columns: str,
    parse_numbers: bool = True,
) -> DataFrame:
    """Cast lake data read with `build_read_schema` to `schema`, retaining `passthrough_columns`."""
    return raw_df.selectExpr(
        *passthrough_columns, *build_exact_value_exprs(schema)
    ).selectExpr(*passthrough_columns, *build_cast_exprs(schema, parse_numbers))


def build_cast_exprs(schema: StructType, parse_numbers: bool = True) -> list[str]:
    """Build SQL expressions that cast exact values to the declared types. Values that cannot be cast become null.

    Spark's JSON reader cannot do this itself: it returns null for `3.0` as an integer and `"12.5"` as a double,
    interprets epoch milliseconds as seconds, and drops an entire array if one element is malformed.
    """
    return [
        f"{_build_cast_expr(quoted(field.name), field.dataType, parse_numbers)} AS {quoted(field.name)}"
        for field in schema
    ]


def _build_cast_expr(value_expr: str, data_type: DataType, parse_numbers: bool) -> str:
    type_prefix_expr = f"left(schema_of_variant({value_expr}), 3)"
    string_expr = f"CAST({value_expr} AS string)"
    match data_type:
        case StructType():
            struct_expr = _members(value_expr, data_type)
            field_exprs = [
                f"{to_sql_literal(name)}, "
                + _build_cast_expr(
                    f"{struct_expr}.{quoted(name)}",
                    data_type[name].dataType,
                    parse_numbers,
                )
                for name in data_type.names
            ]
            return f"CASE WHEN {struct_expr} IS NOT NULL THEN named_struct({', '.join(field_exprs)}) END"
        case ArrayType():
            element_expr = _build_cast_expr(
                "element", data_type.elementType, parse_numbers
            )
            return f"transform(try_cast({value_expr} AS array<variant>), element -> {element_expr})"
        case StringType():
            return f"CASE WHEN {type_prefix_expr} NOT IN ('BOO', 'OBJ', 'ARR') THEN {string_expr} END"
        case NumericType():
            return _number(string_expr, data_type) if parse_numbers else string_expr
        case TimestampType():
            return f"timestamp_micros(try_multiply(try_cast({string_expr} AS bigint), 1000))"
        case BinaryType():
            return f"try_to_binary(coalesce(try_variant_get({value_expr}, '$.B', 'string'), {string_expr}), 'base64')"
        case _:
            return f"try_cast({value_expr} AS {data_type.simpleString()})"


def _members(value_expr: str, struct_type: StructType) -> str:
    return (
        f"try_cast({value_expr} AS struct<{_build_variant_schema(struct_type.names)}>)"
    )


def _build_variant_schema(names: Iterable[str]) -> str:
    return ", ".join(f"{quoted(name)} variant" for name in names)


def _number(string_expr: str, data_type: NumericType) -> str:
    """Express the parsing rules of `functions.numbers` in SQL, since a persistent view can only store SQL text."""
    target_type = data_type.simpleString()
    abs_expr = f"abs(try_cast({string_expr} AS double))"
    castable_expr = f"IF({abs_expr} < 1E-39, '0', {string_expr})"
    if isinstance(data_type, IntegralType):
        rounded_expr = (
            f"try_cast(try_cast({castable_expr} AS decimal(19,0)) AS {target_type})"
        )
        digit_exprs = [
            f"btrim(regexp_replace({expr}, {to_sql_literal(EXPONENT_OR_NON_DIGIT_PATTERN)}, ''), '0')"
            for expr in (string_expr, rounded_expr)
        ]
        number_expr = f"CASE WHEN {' = '.join(digit_exprs)} THEN {rounded_expr} END"
    elif isinstance(data_type, DecimalType):
        number_expr = f"try_cast({castable_expr} AS {target_type})"
    else:
        number_expr = f"CASE WHEN {abs_expr} < double('inf') THEN try_cast({string_expr} AS {target_type}) END"
    return f"CASE WHEN {string_expr} RLIKE {to_sql_literal(DECIMAL_PATTERN)} THEN {number_expr} END"
