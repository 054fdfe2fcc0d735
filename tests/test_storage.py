"""Tests for warehouse tables, CSV exports and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from salesmart.session import session_settings
from salesmart.storage import SchemaChangeError, Warehouse
from salesmart.storage.csv_export import read_report, with_line_numbers, write_report
from salesmart.storage.folders import exists
from salesmart.storage.scratch import (
    iterate_until_done,
    materialize,
    get_shared_folder,
    short_lived_scratch,
)
from tests.building import make_df
from tests.comparing import assert_same_rows, files_by_year, collect_rows

ROWS = [("a", 2022), ("b", 2023), ("c", 2024), ("d", None)]


def create_year_df(spark, rows=ROWS):
    return make_df(spark, "id string, year int", rows)


def reopen_warehouse(warehouse):
    """Reopen the warehouse with no tables registered in the catalog to simulate a new session."""
    return Warehouse(
        warehouse.spark,
        warehouse.location,
        f"{warehouse.database}_later",
        warehouse.file_format,
    )


def test_replace_overwrites_data_and_schema_when_reading_from_same_table(
    spark, warehouse
):
    warehouse.replace("t", create_year_df(spark), partition_by=["year"])
    for column in ("x", "y"):
        warehouse.replace(
            "t", warehouse.table("t").withColumn(column, lit(1)), partition_by=["year"]
        )
    assert_same_rows(
        warehouse.table("t").collect(), [(key, 1, 1, year) for key, year in ROWS]
    )


def test_keep_schema_rejects_column_and_type_changes(spark, warehouse):
    warehouse.replace("t", create_year_df(spark), partition_by=["year"])
    for changed_df in (
        create_year_df(spark).withColumn("x", lit(1)),
        create_year_df(spark).withColumn("id", lit(1)),
    ):
        with pytest.raises(SchemaChangeError):
            warehouse.replace("t", changed_df, partition_by=["year"], keep_schema=True)
    assert_same_rows(warehouse.table("t").collect(), ROWS)


def test_failed_write_leaves_table_unchanged_across_sessions(spark, warehouse):
    warehouse.replace(
        "t", create_year_df(spark, [("old", 2020)]), partition_by=["year"]
    )
    warehouse.replace(
        "t", create_year_df(spark), partition_by=["year"], run_id="run 1/2"
    )
    failing_df = (
        spark.range(100)
        .filter(assert_true(col("id") < 99).isNull())
        .withColumn("year", lit(2023))
    )
    with pytest.raises(PySparkException):
        warehouse.replace("t", failing_df, partition_by=["year"], run_id="run 2/2")
    for session_warehouse in (warehouse, reopen_warehouse(warehouse)):
        assert_same_rows(session_warehouse.table("t").collect(), ROWS)
        assert session_warehouse.written_by(
            "t", "run 1/2"
        ) and not session_warehouse.written_by("t", "run 2/2")


def test_replace_years_overwrites_or_clears_only_target_partitions(spark, warehouse):
    files_before = files_by_year(
        warehouse.replace("t", create_year_df(spark), partition_by=["year"])
    )
    warehouse.replace_years(
        "t",
        create_year_df(spark, [("x", 2023), ("y", 2025), ("ignored", 2022)]),
        [2023, 2025, None],
    )
    for session_warehouse in (warehouse, reopen_warehouse(warehouse)):
        assert_same_rows(
            session_warehouse.table("t").collect(),
            [("a", 2022), ("x", 2023), ("c", 2024), ("y", 2025)],
        )
    files_after = files_by_year(warehouse.table("t"))
    assert (files_after["2022"], files_after["2024"]) == (
        files_before["2022"],
        files_before["2024"],
    )


def test_append_matches_columns_by_name(spark, warehouse):
    warehouse.replace("t", create_year_df(spark), partition_by=["year"])
    warehouse.append("t", create_year_df(spark, [("x", 2030)]).select("year", "id"))
    assert_same_rows(warehouse.table("t").collect(), [*ROWS, ("x", 2030)])


def test_warehouse_supports_orc_and_special_characters_in_path(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "Ann's 100% shop"), "oddly_placed", file_format="orc"
    )
    warehouse.replace("t", create_year_df(spark), partition_by=["year"])
    warehouse.replace_years("t", create_year_df(spark, [("x", 2023)]), [2023, 2024])
    stored_df = reopen_warehouse(warehouse).table("t")
    assert_same_rows(stored_df.collect(), [("a", 2022), ("x", 2023), ("d", None)])
    assert all(path.endswith(".orc") for path in stored_df.inputFiles())


def test_warehouse_rejects_conflicting_database_location(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="already"):
        Warehouse(spark, str(tmp_path), warehouse.database)


def test_cached_table_is_uncached_on_context_exit(spark, warehouse):
    warehouse.replace("t", create_year_df(spark))
    with warehouse.cached("t"):
        assert spark.catalog.isCached(warehouse.sql_name("t"))
    assert not spark.catalog.isCached(warehouse.sql_name("t"))


@pytest.mark.usefixtures("without_coalescing")
def test_multi_file_export_preserves_row_order_and_text(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'a,"b"\\',
        "two\nlines",
        "two\r\nlines",
        "\r",
        "a\0b\t",
        '""',
        "#",
        "é😀",
    ] * 25
    rows = list(enumerate(texts, 1))
    output_dir = str(tmp_path / "report")
    write_report(spark.range(3), output_dir)
    write_report(
        make_df(spark, "number int, text string", rows[::-1]).orderBy("number"),
        output_dir,
    )
    assert len(list(Path(output_dir).glob("*.csv"))) > 1
    numbered_df = with_line_numbers(
        read_report(spark, output_dir, "number int, text string")
    )
    assert_same_rows(
        numbered_df.collect(), [(number, number, text) for number, text in rows]
    )


def test_export_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_report(spark.range(3), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))


def test_short_lived_scratch_deletes_only_files_written_in_its_scope(spark):
    outer_df = materialize(spark.range(1))
    with short_lived_scratch(spark):
        temp_files = materialize(spark.range(1)).inputFiles()
    assert not any(exists(spark, path) for path in temp_files)
    assert collect_rows(outer_df) == [(0,)]


def test_iteration_retains_only_last_two_intermediate_results(spark):
    files = []

    def step(state_df):
        materialized_df = materialize(state_df.withColumn("id", col("id") + 1))
        files.append(materialized_df.inputFiles()[0])
        assert [path for path in files if exists(spark, path)] == files[-2:]
        return materialized_df, len(files) == 4

    assert collect_rows(iterate_until_done(step, spark.range(1))) == [(4,)]
    assert not any(exists(spark, path) for path in files)


def test_reload_picks_up_writes_from_another_session(spark, warehouse):
    warehouse.replace("t", create_year_df(spark, ROWS[:1]))
    other_warehouse = reopen_warehouse(warehouse)
    other_warehouse.replace("t", create_year_df(spark), partition_by=["year"])
    assert_same_rows(warehouse.reload("t").collect(), ROWS)
    other_warehouse.append("t", create_year_df(spark, [("x", 2030)]))
    assert warehouse.reload("t").count() == 5
    for df in (create_year_df(spark), spark.range(3)):
        other_warehouse.replace("t", df)
    assert sorted(collect_rows(warehouse.reload("t"))) == [(0,), (1,), (2,)]


def test_compaction_merges_only_partitions_with_many_small_files(spark, warehouse):
    for rows in (ROWS, [("x", None)], [("y", None)]):
        warehouse.append("t", create_year_df(spark, rows), partition_by=["year"])
    files_before = files_by_year(warehouse.table("t"))
    warehouse.compact("t", most_files=2)
    files_after = files_by_year(warehouse.table("t"))
    assert (
        files_after["2022"] == files_before["2022"]
        and [len(files) for files in files_after.values()] == [1] * 4
    )
    assert_same_rows(warehouse.table("t").collect(), [*ROWS, ("x", None), ("y", None)])


@pytest.mark.parametrize(
    ("chosen", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_compression_defaults_to_zstd_unless_session_overrides_codec(
    spark, warehouse, chosen, codec
):
    with session_settings(spark, chosen):
        files = warehouse.replace(
            "orders", create_year_df(spark), ["year"]
        ).inputFiles()
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in files
    } == {codec}
