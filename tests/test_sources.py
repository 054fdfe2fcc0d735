"""Tests for source file readers. All data is synthetic, and some files are deliberately corrupted."""

import csv
import gzip
import io
import json
import random
import zipfile
from datetime import date

import pytest

from salesmart.plans.landing import (
    CUSTOMER_FEED,
    ORDER_FEED,
    PRODUCT_FEED,
    land_customer_workbooks,
    land_products_csv,
    land_raw_tables,
)
from salesmart.plans.steps import lowercase_headers, scan_json, scan_workbooks
from salesmart.sources import read_csv, read_json, read_workbooks
from salesmart.sources.archives import archived_name, unpack
from salesmart.sources.files import CHUNK_BYTES, read_file_chunks, list_files
from salesmart.sources.schemas import infer_schema, normalize_headers
from tests.building import make_df, make_sheet_xml, make_workbook, write_files
from tests.comparing import assert_same_rows, collect_rows, sql_rows


def generate_random_strings(n, alphabet, seed=8):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 8))) for _ in range(n)]


def test_read_json_matches_keys_by_name_and_skips_malformed_files(spark, tmp_path):
    files = {
        "a.json": '[\n {"Order ID": "A", "Profit": 1},\n {"Profit": 2.5, "Order ID": "B\\u00e9\\n"}, {}\n]',
        "b.json": '{" order-id ": "", "Extra": {"x": [1]}}',
        "cut.json": '[{"Order ID": "lost"}, {"Order',
        "two documents.json": '{"Order ID": "lost"} {"Order ID": "lost"}',
        "not all objects.json": '[{"Order ID": "lost"}, 3]',
        "closed twice.json": '[{"Order ID": "lost"}]],"x":[1',
        "not a number.json": '[{"Order ID": "lost", "Profit": NaN}]',
        "not zipped.json.gz": '{"Order ID": "lost"}',
        "zipped.json.gz": gzip.compress(
            '\ufeff{"ORDER ID": "Z", "Profit": "many"}'.encode()
        ),
        "single quotes.json": "{'Order ID': 'lost'}",
    }
    df = read_json(
        spark, write_files(tmp_path, files), "order_id string, profit double"
    )
    assert_same_rows(
        df.collect(), [("A", 1.0), ("Bé\n", 2.5), (None, None), ("", None), ("Z", None)]
    )


def test_csv_schema_inference_is_lossless(spark, tmp_path):
    files = {
        "a.csv": "Whole,Number,Code,Mixed,Huge,Flag,Day,Blank\n1,1,007,1,9007199254740993,true,2023-03-05,",
        "b.csv": "whole,Number,Code,Mixed,Huge,Late (new)\n-2,2.5,12,n/a,0.5,x",
    }
    df = read_csv(spark, write_files(tmp_path, files))
    non_string_types = {
        "Whole": "bigint",
        "Number": "double",
        "Flag": "boolean",
        "Day": "date",
    }
    assert dict(df.dtypes) == non_string_types | dict.fromkeys(
        ["Code", "Mixed", "Huge", "Blank", "Late_new"], "string"
    )
    assert_same_rows(
        df.select("Whole", "Code", "Huge", "Day", "Late_new").collect(),
        [
            (1, "007", "9007199254740993", date(2023, 3, 5), None),
            (-2, "12", "0.5", None, "x"),
        ],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, line_end):
    values = generate_random_strings(600, 'a ,"\\\n\ré😀#') + ['"\\' * 100_000, "z"]
    records = list(zip(values[::2], values[1::2]))
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        quoting=csv.QUOTE_ALL,
        doublequote=False,
        escapechar="\\",
        lineterminator=line_end,
    )
    writer.writerows([("A", "B"), *records])
    df = read_csv(
        spark, write_files(tmp_path, {"a.csv": buffer.getvalue()}), "a string, b string"
    )
    assert_same_rows(df.collect(), records)


@pytest.mark.parametrize("shop", ["medium_shop", "awkward_shop"])
def test_landed_products_match_python_csv_reader(spark, request, shop):
    def parse_price(text):
        return (
            float(text)
            if text and text.removeprefix("-").replace(".", "", 1).isdigit()
            else None
        )

    data_dir = request.getfixturevalue(shop)
    expected = []
    for (text,) in sql_rows(
        "SELECT coalesce(file_text, '') FROM product_files", data_dir
    ):
        reader = csv.reader(
            io.StringIO(text.removeprefix("\ufeff"), newline=""),
            doublequote=False,
            escapechar="\\",
        )
        for record in list(filter(None, reader))[1:]:
            fields = [field or None for field in record] + [None] * 5
            expected.append((*fields[:4], parse_price(fields[4])))
    assert_same_rows(land_products_csv(spark, data_dir).collect(), expected)


def test_read_workbooks_converts_all_cell_types_to_strings(spark, tmp_path):
    cells = {
        '<c r="C2" t="s"><v>0</v></c>': " shared ",
        '<c r="C2" t="s"><v>1</v></c>': "rich text",
        '<c r="C2" t="inlineStr"><is><t>a_x000D_\nb</t></is></c>': "a\r\nb",
        '<c r="C2"><v>2.125550147E9</v></c>': "2125550147",
        '<c r="C2"><v>1.5</v></c>': "1.5",
        '<c r="C2" s="1"><v>44990</v></c>': "44990",
        '<c r="C2" t="b"><v>0</v></c>': "false",
        '<c r="C2" t="str"><f>UPPER("a")</f><v>A</v></c>': "A",
        '<c r="C2" t="e"><v>#N/A</v></c>': None,
        '<c r="C2"/>': None,
    }
    rows_xml = "".join(
        f"<row><c><v>{index}</v></c>{cell}</row><row><c/></row>"
        for index, cell in enumerate(cells)
    )
    content = make_workbook(
        {
            "Notes": make_sheet_xml(["Value"], ["elsewhere"]),
            "WorkSheet": make_sheet_xml(["Number", "Skipped", "Value"]) + rows_xml,
        },
        shared="<si><t> shared </t></si><si><r><t>rich</t></r><r><t> text</t></r><rPh><t>hint</t></rPh></si>",
        styles='<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>',
    )
    df = read_workbooks(
        spark,
        write_files(tmp_path, {"a.xlsx": content}),
        "number int, skipped string, value string",
    )
    assert_same_rows(
        df.collect(),
        [(index, None, value) for index, value in enumerate(cells.values())],
    )


def test_customer_workbook_round_trip_handles_any_column_layout(spark, shop_of):
    names = generate_random_strings(40, "a <&\n\té😀")
    rows = [(f"C{index}", name) for index, name in enumerate(names)]
    standard_workbook = make_workbook(
        {"WorkSheet": make_sheet_xml(["Customer ID", "Customer Name"], *rows[:20])}
    )
    reordered_sheet = make_sheet_xml(
        ["Other", " CUSTOMER-NAME", "(customer id)"],
        *[("x", name, key) for key, name in rows[20:]],
    )
    files = {
        "a": standard_workbook,
        "b": make_workbook({"WorkSheet": reordered_sheet}),
        "c": make_workbook({"Sheet1": reordered_sheet}),
        "d": standard_workbook[:-40],
    }
    landed_df = land_customer_workbooks(
        spark, shop_of(customer_workbooks=[*files.items(), ("e", None)])
    )
    assert_same_rows(landed_df.collect(), [(*row, *[None] * 6) for row in rows])


def test_landing_with_inferred_schemas_preserves_all_columns(spark, shop_of):
    data_dir = shop_of(
        order_files=[
            ("a", '[{"Row ID": 1, "Note": ""}, {"Row ID": 2, "Note": null}]'),
            ("b", '{"row-id": 3}'),
        ],
        product_files=[
            ("a", 'Product ID,List Price\nP1,2\nP2,n/a\nP3,""'),
            ("b", "Only (here)"),
        ],
        customer_workbooks=[
            (
                "a",
                make_workbook(
                    {"WorkSheet": make_sheet_xml(["Customer ID", "City"], ["C1"])}
                ),
            )
        ],
    )
    expected = [
        ("orders", "row_id", "bigint", 3, 3),
        ("orders", "note", "string", 3, 1),
        ("products", "product_id", "string", 3, 3),
        ("products", "list_price", "string", 3, 2),
        ("products", "only_here", "string", 3, 0),
        ("customers", "customer_id", "string", 1, 1),
        ("customers", "city", "string", 1, 0),
    ]
    assert_same_rows(land_raw_tables(spark, data_dir).collect(), expected)
    assert scan_json(spark, data_dir).columns == ["Row_ID", "Note"]
    assert scan_workbooks(spark, data_dir).first().asDict() == {
        "Customer_ID": "C1",
        "City": None,
    }
    assert set(lowercase_headers(spark, data_dir).columns) == {
        "product_id",
        "list_price",
        "only_here",
    }


def test_reads_line_delimited_json_and_csv_with_doubled_quotes(spark, tmp_path):
    json_lines = "\n".join(
        json.dumps({"Row ID": row_id, "Tags": ["a"]}) for row_id in range(3)
    )
    input_dir = write_files(
        tmp_path,
        {"a.json": json_lines, "a.csv": 'Sub-Category,List Price\n"5"", blue\\",2.5'},
    )
    assert collect_rows(
        read_json(spark, f"{input_dir}/a.json", line_delimited=True).filter(
            "Row_ID = 2"
        )
    ) == [(2, ["a"])]
    product = read_csv(spark, f"{input_dir}/a.csv", escape='"').first()
    assert product.asDict() == {"Sub_Category": '5", blue\\', "List_Price": 2.5}


def test_json_schema_inference_preserves_native_types_and_precision(spark, tmp_path):
    files = {
        "a.json": '[{"Id": "1.10", "Mixed": 1, "Fine": 0.12345678901234567890123, "Big": 9007199254740993, "Sum": 1,'
        ' "Box": {"size": 1, "tags": []}, "Lines": [{"n": 1}, {"n": 2.5, "gift": true}]}]',
        "b.json": '{"Id": "1.1", "Mixed": "2", "Big": 0.5, "Sum": 2.50, "box": {"tags": ["x"]}}',
        "broken.json": '{"Lost": 1, "Sum": "text"} x',
    }
    df = read_json(spark, write_files(tmp_path, files))
    assert dict(df.dtypes) == {
        **dict.fromkeys(["Id", "Mixed", "Fine", "Big"], "string"),
        "Sum": "double",
        "Box": "struct<size:bigint,tags:array<string>>",
        "Lines": "array<struct<gift:boolean,n:double>>",
    }
    assert sorted(
        collect_rows(
            df.select("Id", "Mixed", "Fine", "Big", "Sum", "Box.tags", "Lines.n")
        )
    ) == [
        ("1.1", "2", None, "0.5", 2.5, ["x"], None),
        (
            "1.10",
            "1",
            "0.12345678901234567890123",
            "9007199254740993",
            1.0,
            [],
            [1.0, 2.5],
        ),
    ]


def test_product_feed_parses_only_finite_prices_and_handles_mixed_line_endings(
    spark, tmp_path
):
    text = (
        '\ufeff\r\n\nheader\r\n1,,,a\\,1e999\n\r\n2,,,"b\r\n",NaN\r\n3,,,5" nail,-.5e1'
        + ",surplus" * 30_000
    )
    df = PRODUCT_FEED.read(spark, write_files(tmp_path, {"a.csv": text})).select(
        "product_name", "list_price"
    )
    assert_same_rows(df.collect(), [("a\\", None), ("b\r\n", None), ('5" nail', -5.0)])


def test_workbook_schema_inference_preserves_native_types(spark, tmp_path):
    cells = '<c t="inlineStr"><is><t>1.10</t></is></c><c><v>7</v></c><c s="1"><v>44990</v></c><c t="b"><v>1</v></c>'
    sheet = (
        make_sheet_xml(["Code", "Count", "Day", "Flag"]) + f"<row>{cells}</row>" * 2500
    )
    content = make_workbook(
        {"Draft": sheet},
        styles='<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>',
    )
    df = read_workbooks(
        spark, write_files(tmp_path, {"a.xlsx": content}), sheets=["Final", "Draft"]
    )
    assert collect_rows(df) == [("1.10", 7, date(2023, 3, 5), True)] * 2500


def test_blank_first_row_is_treated_as_header(spark, tmp_path):
    rows_xml = make_sheet_xml(["Customer ID"], ["C2"])
    sheets = {
        "blank": make_sheet_xml([None]) + rows_xml,
        "left out": rows_xml.replace("<row>", '<row r="2">', 1),
    }
    input_dir = write_files(
        tmp_path,
        {name: make_workbook({"WorkSheet": sheet}) for name, sheet in sheets.items()},
    )
    metadata_df = CUSTOMER_FEED.file_format.examine(list_files(spark, input_dir))
    assert collect_rows(metadata_df.select("headers", "n_records")) == [([], 2)] * 2
    assert collect_rows(CUSTOMER_FEED.read(spark, input_dir)) == [(None,) * 8] * 4


def test_bit_flips_do_not_fail_job_and_unreadable_files_are_skipped(spark, tmp_path):
    sheets = {
        "WorkSheet": make_sheet_xml(["Customer ID"], *[[f"C{n}"] for n in range(9)])
    }
    compression_methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    contents_by_feed = {
        ORDER_FEED: [
            json.dumps(
                [{"Order ID": f"é{n}", "Profit": n / 8} for n in range(9)]
            ).encode()
        ],
        PRODUCT_FEED: [b"a,b,c\r\n" + b"P1,Office,Pens and nibs\n" * 9],
        CUSTOMER_FEED: [
            make_workbook(sheets, compression=method) for method in compression_methods
        ],
    }
    rng = random.Random(9)
    for feed, contents in contents_by_feed.items():
        files = {str(n): bytearray(rng.choice(contents)) for n in range(150)}
        for content in files.values():
            content[rng.randrange(len(content))] ^= 1 << rng.randrange(8)
        input_dir = write_files(tmp_path / feed.table, files)
        file_metadata = feed.file_format.examine(list_files(spark, input_dir)).collect()
        assert len(file_metadata) == 150
        assert (
            len(feed.read(spark, input_dir).collect())
            == sum(file.n_records for file in file_metadata)
            > 0
        )


def test_reads_values_spanning_chunk_boundaries(spark, tmp_path):
    values = ["a,\n" * CHUNK_BYTES, *map(str, range(100_000))]
    csv_text = "\n".join(f'"{value}"' for value in ["Text", *values])
    files = {
        "a.json": json.dumps([{"Text": value} for value in values], indent=1),
        "a.csv": csv_text,
        "b.csv": csv_text[:-1],
    }
    input_dir = write_files(tmp_path, files)
    assert (
        read_json(spark, f"{input_dir}/*.json", "text string")
        .toArrow()["text"]
        .to_pylist()
        == values
    )
    assert (
        read_csv(spark, f"{input_dir}/*.csv", "text string")
        .toArrow()["text"]
        .to_pylist()
        == values
    )


def test_schema_inference_has_no_column_limit(spark, tmp_path):
    headers = [f"h{n}" for n in range(10_001)]
    files_df = list_files(spark, write_files(tmp_path, {"a.csv": ",".join(headers)}))
    normalized_df = normalize_headers(PRODUCT_FEED.file_format.examine(files_df))
    cells_df = normalized_df.selectExpr(
        "posexplode(names) AS (position, name)", "'text' AS kind"
    )
    assert infer_schema(cells_df, texts=()).names == headers


def test_unpack_preserves_file_names_and_prevents_path_traversal(spark, tmp_path):
    names = [
        "../up.json",
        "/root.json",
        "_hidden",
        ".dot",
        "a b+c%20:*[é].gz",
        "year=1",
        "A",
        "a",
        "x._COPYING_",
        "",
    ]
    files = [(name, f"content of {name}".encode()) for name in names]
    output_dir = unpack(
        make_df(spark, "file_name string, content binary", files),
        str(tmp_path / "inbox"),
    )
    unpacked_df = read_file_chunks(list_files(spark, output_dir)).select(
        archived_name("file_name"), "content"
    )
    assert_same_rows(unpacked_df.collect(), files)
    assert [entry.name for entry in tmp_path.iterdir()] == ["inbox"]
