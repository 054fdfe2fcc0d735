"""Builders for small test tables and files. All people, addresses and orders in the tests are synthetic."""

import io
import zipfile
from datetime import UTC, datetime, timedelta
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from salesmart.sources.tables import SCHEMAS

START_TIME = datetime(2023, 3, 6, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ORDER_DEFAULTS = {
    "order_date": "6/3/2023",
    "ship_date": "8/3/2023",
    "ship_mode": "Ground",
    "customer_id": "C1",
    "product_id": "P1",
    "quantity": 1,
    "price": 10.0,
    "discount": 0.0,
    "profit": 1.0,
}
_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def timestamp_at(**offset):
    return START_TIME + timedelta(**offset)


def make_order_line(row_id, order_id, **overrides):
    return {
        "row_id": row_id,
        "order_id": order_id,
        "entered_at": START_TIME,
        **_ORDER_DEFAULTS,
        **overrides,
    }


def make_correction(change_id, order_id, **overrides):
    return {
        "change_id": change_id,
        "changed_at": timestamp_at(hours=change_id),
        "order_id": order_id,
        **_ORDER_DEFAULTS,
        **overrides,
    }


def make_customer(customer_id, customer_name="Ann Lee", **overrides):
    return {
        "customer_id": customer_id,
        "customer_name": customer_name,
        "country": "Arvia",
        "city": "Tol",
        **overrides,
    }


def update(change_id, customer_id, customer_name="Ann Lee", **overrides):
    return {
        "change_id": change_id,
        "changed_at": timestamp_at(hours=change_id),
        **make_customer(customer_id, customer_name, **overrides),
    }


def make_product(product_id, category="Office", sub_category="Pens", **overrides):
    return {
        "product_id": product_id,
        "category": category,
        "sub_category": sub_category,
        **overrides,
    }


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples. ``schema`` is a flat DDL string or the name of a raw table."""
    fields = dict(field.split() for field in SCHEMAS.get(schema, schema).split(","))
    rows = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in fields.items()}
        ),
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_shop(directory, **tables):
    """Write every raw table to ``directory`` as Parquet. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def write_files(directory, files):
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def make_sheet_xml(*rows):
    """Build worksheet XML, writing each value as an inline string and None as a blank cell."""

    def make_cell_xml(value):
        return (
            "<c/>"
            if value is None
            else f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        )

    return "".join(f"<row>{''.join(map(make_cell_xml, row))}</row>" for row in rows)


def make_workbook(
    sheets, shared="", styles="", options="", compression=zipfile.ZIP_DEFLATED
):
    """Build XLSX bytes from XML fragments for each sheet's rows, the shared strings and the styles."""
    sheet_entries = "".join(
        f'<sheet name="{name}" sheetId="{i + 1}" r:id="r{i}"/>'
        for i, name in enumerate(sheets)
    )
    relationships = "".join(
        f'<Relationship Id="r{i}" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/s{i}.xml"/>'
        for i in range(len(sheets))
    )
    parts = {
        "workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{options}<sheets>{sheet_entries}</sheets></workbook>',
        "_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
        "sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared}</sst>",
        "styles.xml": f"<styleSheet {_SPREADSHEET_XMLNS}>{styles}</styleSheet>",
    }
    for i, rows in enumerate(sheets.values()):
        parts[f"worksheets/s{i}.xml"] = (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()
