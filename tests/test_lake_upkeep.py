"""Tests for data lake chunk repair and table compaction. File corruption is simulated."""

import pytest
from pyspark import TaskContext
from pyspark.sql import Row
from pyspark.sql.functions import input_file_name, udf

from tests.comparison import assert_same_rows, collect_rows
from tests.inputs import scan_pages, tagged
from tillhouse import schemas
from tillhouse.plans import compaction
from tillhouse.sinks.named_chunks import ChunkStore
from tillhouse.sources.catalog import Catalog


def snapshot_files(directory):
    return {
        path.name: (path.stat().st_mtime_ns, path.read_text("utf-8"))
        for path in directory.iterdir()
    }


def test_repair_rewrites_only_corrupt_or_missing_chunks(spark, tmp_path):
    page_bodies = [
        [tagged(id="ñ"), tagged(id="b")],
        '{"Items":[',
        [],
        [tagged(id="c")],
        [tagged(id="d")],
    ]
    pages_df = scan_pages(
        spark,
        ("t", 1, [tagged(id="old")]),
        *[("t", 2, body) for body in page_bodies],
        ("../up", 1, []),
    )
    store = ChunkStore(spark, str(tmp_path / "lake"))
    table_dir = tmp_path / "lake" / "t"
    store.repair(pages_df)
    original_files = snapshot_files(table_dir)
    expected_contents = ['{"id":"ñ"}\n{"id":"b"}\n', "", '{"id":"c"}\n', '{"id":"d"}\n']
    assert [
        original_files[f"t-data-{i}.json"][1] for i in range(len(original_files))
    ] == expected_contents
    assert [path.name for path in tmp_path.iterdir()] == ["lake"]

    (table_dir / "t-data-2.json").write_text('{"id":"x"}\n')
    (table_dir / "t-data-3.json").rename(table_dir / "t-data-9.json")
    findings_df = store.repair(pages_df.filter("source_table = 't'")).select(
        "chunk_path", "finding"
    )
    expected_findings = {
        0: "intact",
        1: "intact",
        2: "damaged",
        3: "missing",
        9: "stale",
    }
    assert_same_rows(
        findings_df,
        [(f"t/t-data-{i}.json", finding) for i, finding in expected_findings.items()],
    )
    repaired_files = snapshot_files(table_dir)
    assert [
        repaired_files[name][1] for name in sorted(repaired_files)
    ] == expected_contents
    assert all(
        repaired_files[name] == original_files[name]
        for name in ("t-data-0.json", "t-data-1.json")
    )


def test_repair_fails_if_a_chunk_cannot_be_written(spark, tmp_path):
    (tmp_path / "t" / "t-data-0.json" / "a folder in the way").mkdir(parents=True)
    with pytest.raises(Exception, match="t-data-0.json"):
        ChunkStore(spark, str(tmp_path)).repair(scan_pages(spark, ("t", 1, [])))


def test_compaction_swaps_table_only_after_validation_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "chunks").mkdir()
    for i in range(6):
        (tmp_path / "chunks" / f"{i}.json").write_text(f'{{"units": {i}.0}}\n{{}}\n')
    catalog = Catalog.for_run(spark, "shop")
    output_dir = str(tmp_path / "compacted")
    catalog.register_lake_folder(
        "stock", str(tmp_path / "chunks"), schemas.struct(units=schemas.COUNT)
    )
    catalog.create_view(
        "totals",
        f"SELECT count(*) AS rows, sum(units) AS units FROM {catalog.identifier('stock')}",
    )

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="table is unchanged"
    ):
        patch.setattr(
            compaction, "_fingerprint", lambda df: Row(rows=len(df.inputFiles()))
        )
        compaction.compact(catalog, "stock", output_dir)
    assert len(catalog.table("totals").inputFiles()) == 6

    assert compaction.compact(catalog, "stock", output_dir, file_rows=6)
    files = catalog.table("totals").inputFiles()
    assert len(files) == 2 and all(name.endswith(".parquet") for name in files)
    assert_same_rows(catalog.table("totals"), [(12, 15)])
    assert not compaction.compact(catalog, "stock", output_dir)
    assert sorted(catalog.table("totals").inputFiles()) == sorted(files)


def test_single_file_compaction_parses_chunks_in_parallel(
    spark, tmp_path, monkeypatch, configure
):
    configure({"spark.sql.files.minPartitionNum": "6"})
    (tmp_path / "chunks").mkdir()
    for i in range(6):
        (tmp_path / "chunks" / f"{i}.json").write_text(f'{{"units": {i}}}\n')
    catalog = Catalog.for_run(spark, "shop")
    catalog.register_lake_folder(
        "stock", str(tmp_path / "chunks"), schemas.struct(units=schemas.COUNT)
    )
    with_partition_id_df = catalog.table("stock").withColumn(
        "task", udf(lambda: TaskContext.get().partitionId(), "int")()
    )

    with monkeypatch.context() as patch:
        patch.setattr(Catalog, "table", lambda _catalog, _name: with_partition_id_df)
        patch.setattr(compaction, "_fingerprint", lambda df: Row(rows=df.count()))
        assert compaction.compact(catalog, "stock", str(tmp_path / "compacted"))
    compacted_df = catalog.table("stock")
    assert (
        len(compacted_df.inputFiles()) == 1
        and compacted_df.select("task").distinct().count() == 6
    )
    assert_same_rows(compacted_df.select("units"), [(i,) for i in range(6)])


def test_compaction_parses_each_row_once(spark, tmp_path, monkeypatch):
    (tmp_path / "chunks").mkdir()
    for i in range(6):
        (tmp_path / "chunks" / f"{i}.json").write_text(f'{{"units": {i}}}\n')
    catalog = Catalog.for_run(spark, "shop")
    parse_count = spark.sparkContext.accumulator(0)
    catalog.register_lake_folder(
        "stock", str(tmp_path / "chunks"), schemas.struct(units=schemas.COUNT)
    )

    @udf("bigint")
    def count_parsed_row(units):
        parse_count.add(1)
        return units

    instrumented_df = catalog.table("stock").withColumn(
        "units", count_parsed_row("units")
    )
    with monkeypatch.context() as patch:
        patch.setattr(Catalog, "table", lambda _catalog, _name: instrumented_df)
        assert compaction.compact(catalog, "stock", str(tmp_path / "compacted"))
    assert parse_count.value == 6
    assert_same_rows(catalog.table("stock"), [(i,) for i in range(6)])


def make_chunked_catalog(spark, table_dir, schema, chunks):
    """Create a catalog whose `chunked` table has one file per list of lines in `chunks`."""
    table_dir.mkdir()
    for i, lines in enumerate(chunks):
        (table_dir / f"{i}.json").write_text("".join(f"{line}\n" for line in lines))
    catalog = Catalog.for_run(spark, "shop")
    catalog.register_lake_folder("chunked", str(table_dir), schema)
    return catalog


def make_chunked_units_catalog(spark, table_dir, chunk_sizes):
    chunks = [
        [f'{{"units": {units}}}' for units in range(size)] for size in chunk_sizes
    ]
    return make_chunked_catalog(
        spark, table_dir, schemas.struct(units=schemas.COUNT), chunks
    )


@pytest.mark.parametrize("file_rows", [60, 20])
def test_compaction_reads_parsed_rows_only_in_write_stage(
    spark, tmp_path, configure, stages_of, file_rows
):
    configure({"spark.sql.files.minPartitionNum": "6"})
    catalog = make_chunked_units_catalog(spark, tmp_path / "chunks", [10] * 6)
    tasks_per_stage = stages_of(
        lambda: compaction.compact(
            catalog, "chunked", str(tmp_path / "compacted"), file_rows
        )
    )
    assert tasks_per_stage[:2] == [6, 60 // file_rows] and 6 not in tasks_per_stage[2:]


@pytest.mark.parametrize(
    "sizes", [[10] * 6, [60], [45, 3, 3, 3, 3, 3]], ids=["even", "one", "uneven"]
)
def test_compacted_files_have_target_row_count_regardless_of_chunk_sizes(
    spark, tmp_path, configure, sizes
):
    configure({"spark.sql.files.minPartitionNum": "64"})
    catalog = make_chunked_units_catalog(spark, tmp_path / "chunks", sizes)
    compaction.compact(catalog, "chunked", str(tmp_path / "compacted"), file_rows=20)
    assert [
        count
        for _, count in collect_rows(
            catalog.table("chunked").groupBy(input_file_name()).count()
        )
    ] == [20] * 3


@pytest.mark.parametrize(
    "lines",
    [
        [],
        [
            "{}",
            '{"order_id": ""}',
            '{"items": []}',
            '{"items": [null]}',
            '{"items": [{}]}',
            '{"order_id": "cut',
        ],
    ],
    ids=["empty", "odd"],
)
def test_compaction_preserves_nulls_duplicates_and_empty_tables(spark, tmp_path, lines):
    catalog = make_chunked_catalog(
        spark, tmp_path / "chunks", schemas.SOURCES["orders"], [lines] * 2
    )
    original_dtypes = catalog.table("chunked").dtypes
    original_rows = catalog.table("chunked").collect()
    assert compaction.compact(catalog, "chunked", str(tmp_path / "compacted"))
    compacted_df = catalog.table("chunked")
    assert (
        compacted_df.dtypes == original_dtypes and len(compacted_df.inputFiles()) == 1
    )
    assert sorted(map(repr, compacted_df.collect())) == sorted(
        map(repr, original_rows)
    ) and len(original_rows) == 2 * len(lines)


@pytest.mark.parametrize("file_rows", [4, 1], ids=["merged", "shuffled"])
def test_compaction_detects_a_changed_value(spark, tmp_path, monkeypatch, file_rows):
    catalog = make_chunked_units_catalog(spark, tmp_path / "chunks", [2, 2])
    original_checkpointed = compaction.checkpointed
    monkeypatch.setattr(
        compaction,
        "checkpointed",
        lambda df: original_checkpointed(df).replace(0, None),
    )
    with pytest.raises(RuntimeError, match="table is unchanged"):
        compaction.compact(catalog, "chunked", str(tmp_path / "compacted"), file_rows)
    assert_same_rows(catalog.table("chunked"), [(0,), (1,)] * 2)
