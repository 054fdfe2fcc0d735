"""Tests that split reads of large JSON arrays and worksheets match whole-file reads. Data and corruption are synthetic."""

import json

import pytest

from salesmart.sources.json_files import JsonFormat
from salesmart.sources.workbooks import WorkbookFormat
from tests.building import make_sheet_xml, make_workbook, write_files
from tests.comparing import assert_same_rows

SMALL_SPLIT_FORMAT = JsonFormat(piece_bytes=500)


def make_json_document(**layout):
    records = [
        {
            "Row ID": n,
            "Note": 'é"},{\\' * (n % 3),
            "Lines": [{"n": n}, {"n": 0}],
            "Mixed": {"a": 1} if n % 2 else "x",
        }
        for n in range(60)
    ]
    text = json.dumps(
        [*records, {"row id": 60, "Late": True, "Note": 0.25}],
        ensure_ascii=False,
        **layout,
    )
    return text.replace("0.25", "2023.10")


@pytest.mark.parametrize("layout", [{}, {"indent": 2}])
def test_large_array_is_split_across_tasks_without_data_loss(spark, tmp_path, layout):
    input_dir = write_files(
        tmp_path,
        {"large": f"\ufeff{make_json_document(**layout)}\n", "small": '{"Row ID": -1}'},
    )
    split_df = SMALL_SPLIT_FORMAT.read(spark, input_dir)
    unsplit_df = JsonFormat().read(spark, input_dir)
    assert split_df.dtypes == unsplit_df.dtypes
    assert_same_rows(split_df.collect(), unsplit_df.collect())

    schema = "note string, mixed long, late boolean"
    split_df, unsplit_df = (
        reader.read_with_file_ids(spark, input_dir, schema)
        for reader in (SMALL_SPLIT_FORMAT, JsonFormat())
    )
    assert_same_rows(split_df.collect(), unsplit_df.collect())
    assert len(split_df.inputFiles()) > 10 and split_df.count() == 62


def test_malformed_split_rejects_entire_file(spark, tmp_path):
    text = make_json_document()
    malformed_files = {
        "cut off": text[:-1],
        "goes on": f"{text} x",
        "gap": text.replace('"Row ID": 30', '"Row ID": '),
    }
    input_dir = write_files(
        tmp_path, {"sound": text, "twice": f"{text},{text}", **malformed_files}
    )
    assert len(SMALL_SPLIT_FORMAT.read(spark, input_dir, "note string").collect()) == 61


def test_large_single_object_is_not_split(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {"one": json.dumps({"Row ID": 1, "Lines": [{"n": n} for n in range(60_000)]})},
    )
    records_df = JsonFormat(piece_bytes=100_000).read(spark, input_dir)
    assert_same_rows(
        records_df.selectExpr("row_id", "size(lines)").collect(), [(1, 60_000)]
    )


def test_large_sheet_is_split_across_tasks_unless_xml_is_irregular_or_malformed(
    spark, tmp_path
):
    sheet_xml = make_sheet_xml(
        ["Id", "Name"], *[[str(n), f"</row> {n}"] for n in range(2000)]
    )
    split_reader = WorkbookFormat(large_bytes=1000)
    records_df = split_reader.read(
        spark, write_files(tmp_path, {"plain": make_workbook({"WorkSheet": sheet_xml})})
    )
    assert_same_rows(
        records_df.collect(), [(str(n), f"</row> {n}") for n in range(2000)]
    )
    assert records_df.selectExpr("spark_partition_id()").distinct().count() > 1

    edge_case_sheets = {
        "remark": f"{sheet_xml}<!-- </row> -->",
        "damaged": sheet_xml.replace("<t>1500<", "<t>&<"),
    }
    input_dir = write_files(
        tmp_path,
        {
            name: make_workbook({"WorkSheet": xml})
            for name, xml in edge_case_sheets.items()
        },
    )
    assert_same_rows(
        split_reader.read(spark, input_dir, "id long").collect(),
        [(n,) for n in range(2000)] * 2,
    )
