"""Read one named sheet from each XLSX input file.

Spark has no XLSX data source, so tasks unzip the files and emit cell values as strings, in chunks of rows.
Header matching and type inference run in Spark, as for the other formats. The rows of a large sheet are sharded
across tasks. If any shard fails to decode, the whole file is read by a single task instead.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import cycle, islice
from types import SimpleNamespace
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    every,
    explode,
    get,
    inline,
    least,
    lit,
    sequence,
)
from pyspark.sql.pandas.types import from_arrow_schema

from salesmart.sources.files import (
    CHUNK_BYTES,
    MALFORMED,
    NO_SHEET,
    FileSummary,
    FileOpener,
    Paths,
    UnreadableFile,
    inspect_files,
    file_id_filter,
    list_large_files,
    list_files,
    make_file_opener,
    iter_batch_rows,
)
from salesmart.sources.schemas import (
    BOOLEAN,
    DATE,
    FRACTION,
    TEXT,
    TIME,
    Schema,
    as_struct,
    select_columns_by_header,
    infer_schema,
    infer_integer_kind,
    normalize_headers,
    with_column_positions,
)
from salesmart.storage.scratch import materialize

# The sheet name used in customer workbooks.
DEFAULT_SHEETS = ("WorkSheet",)

# Built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(45, 48)}
_RECORDS_PER_CHUNK = 1000
# Materialized chunks are smaller because Spark reads thousands of stored rows per batch.
_RECORDS_PER_STORED_CHUNK = 50
_STORED_CHUNKS_PER_BATCH = 100
_SHARD_BLOCK_BYTES = 2**15
# Size limit for the non-sheet parts of a workbook, which every shard's task holds in memory.
_MAX_REPEATED_BYTES = 32 * 2**20
_STRING_LIST_TYPE = pa.list_(pa.string())
_KIND_LIST_TYPE = pa.list_(pa.struct({"position": pa.int32(), "kind": pa.string()}))
_CHUNK_SCHEMA = pa.schema(
    {
        "headers": _STRING_LIST_TYPE,
        "records": pa.list_(_STRING_LIST_TYPE),
        "kinds": _KIND_LIST_TYPE,
    }
)


@dataclass(frozen=True)
class WorkbookFormat:
    """Reader for the first of ``sheets`` found in each workbook. The first row is the header; blank rows are skipped.

    As strings, integers are plain digits, booleans are ``true`` or ``false`` and formulas are their cached value.
    Missing, blank and error cells are null. Schema inference uses the native cell types, so numeric text stays a
    string. Date-formatted numbers become dates only when the schema is inferred. Files larger than ``large_bytes``
    are sharded across tasks.
    """

    sheets: tuple[str, ...] = DEFAULT_SHEETS
    large_bytes: int = 4 * 2**20

    def examine(self, files: DataFrame) -> DataFrame:
        """Return each file's status, record count and headers."""
        return inspect_files(files, partial(_inspect_workbook, self.sheets))

    def read(
        self,
        spark: SparkSession,
        paths: Paths,
        schema: Schema = None,
        texts: Collection[str] = (),
    ) -> DataFrame:
        """See :meth:`salesmart.sources.schemas.FileFormat.read`."""
        chunks = normalize_headers(
            self._portions(spark, paths, with_dates=schema is None)
        )
        if schema is None:
            chunks = materialize(chunks)
            cells = chunks.select("names", inline("kinds")).withColumn(
                "name", get("names", "position")
            )
            schema = infer_schema(cells, texts)
        schema = as_struct(schema)
        records = with_column_positions(chunks, schema).withColumn(
            "record", explode("records")
        )
        return select_columns_by_header(records, schema)

    def _portions(
        self, spark: SparkSession, paths: Paths, with_dates: bool
    ) -> DataFrame:
        def read_unsharded(files: DataFrame) -> DataFrame:
            return files.mapInArrow(
                partial(_decode_batches, self.sheets, with_dates),
                from_arrow_schema(_CHUNK_SCHEMA),
            )

        files = list_files(spark, paths)
        large_files = list_large_files(spark, paths, self.large_bytes)
        if large_files is None:
            return read_unsharded(files)
        parallelism = spark.sparkContext.defaultParallelism
        shard_counts = large_files.withColumn(
            "shares", least(ceil(col("length") / self.large_bytes), lit(parallelism))
        )
        shards = shard_counts.withColumn(
            "share", explode(sequence(lit(0), col("shares") - 1))
        ).repartition(parallelism)
        decode = partial(_decode_shards, self.sheets, with_dates)
        shard_chunks = materialize(
            shards.mapInArrow(
                decode, from_arrow_schema(_CHUNK_SCHEMA).add("file_id", "long")
            )
        )
        file_results = (
            shard_chunks.groupBy("file_id")
            .agg(every(col("headers").isNotNull()))
            .collect()
        )
        is_decoded = file_id_filter(
            [file_id for file_id, is_valid in file_results if is_valid]
        )
        return (
            shard_chunks.where(is_decoded)
            .drop("file_id")
            .union(read_unsharded(files.where(~is_decoded)))
        )


def _inspect_workbook(sheets: Sequence[str], open_file: FileOpener) -> FileSummary:
    with _open_sheet(open_file, sheets, with_dates=False) as sheet:
        return FileSummary(sum(1 for _ in sheet.records), sheet.headers)


def _decode_batches(
    sheets: Sequence[str], with_dates: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a file's chunks only after it has decoded successfully. The XLSX row limit bounds the buffered rows."""
    pending, pending_bytes = [], 0
    for file in (file for batch in batches for file in iter_batch_rows(batch)):
        chunks = []
        with (
            suppress(UnreadableFile),
            _open_sheet(make_file_opener(file), sheets, with_dates) as sheet,
        ):
            chunks = list(sheet.portions())
        for chunk in chunks:
            pending.append(chunk)
            pending_bytes += chunk.nbytes
            if pending_bytes >= CHUNK_BYTES:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _decode_shards(
    sheets: Sequence[str], with_dates: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's chunks with their ``file_id``. A chunk with null headers marks a failed shard."""
    for file in (file for batch in batches for file in iter_batch_rows(batch)):
        try:
            with _open_sheet(
                make_file_opener(file),
                sheets,
                with_dates,
                file["share"],
                file["shares"],
            ) as sheet:
                chunks = list(sheet.portions(_RECORDS_PER_STORED_CHUNK))
        except UnreadableFile:
            chunks = [pa.RecordBatch.from_pylist([{}], _CHUNK_SCHEMA)]
        for start in range(0, len(chunks), _STORED_CHUNKS_PER_BATCH):
            output_batch = pa.concat_batches(
                chunks[start : start + _STORED_CHUNKS_PER_BATCH]
            )
            yield output_batch.append_column(
                "file_id", pa.array([file["file_id"]] * len(output_batch), pa.int64())
            )


def _iter_shard_xml(sheet: BinaryIO, share: int, shares: int) -> Iterator[bytes]:
    """Yield a sheet's XML with only the first row and this shard's rows, assigned round-robin in small blocks."""

    def require_splittable(xml: bytes) -> bytes:
        if b"<!" in xml or b":row" in xml or b"<?" in xml.replace(b"<?xml ", b"", 1):
            raise ValueError("Only a parser can tell where these rows end")
        return xml

    prefix, row_end, remainder = sheet.read(_SHARD_BLOCK_BYTES).partition(b"</row>")
    if not row_end:
        raise ValueError("The end of the first row was not found")
    yield require_splittable(prefix + row_end)
    for shard_index in cycle(range(shares)):
        block = sheet.read(max(_SHARD_BLOCK_BYTES, len(remainder)))
        rows, row_end, remainder = (remainder + block).rpartition(b"</row>")
        if row_end and shard_index == share:
            yield require_splittable(rows + row_end)
        if not block:
            break
    yield require_splittable(remainder)


@contextmanager
def _open_sheet(
    open_file: FileOpener,
    sheets: Sequence[str],
    with_dates: bool,
    share: int = 0,
    shares: int = 1,
) -> Iterator["_Sheet"]:
    """Open a sheet, reading the whole archive up front so that storage errors aren't mistaken for a malformed file."""
    with open_file() as stream:
        content = stream.read()
    try:
        yield _Sheet(content, sheets, with_dates, share, shares)
    except (UnreadableFile, MemoryError):
        raise
    except Exception as error:
        raise UnreadableFile(MALFORMED) from error


class _Sheet:
    """One sheet of an XLSX file, exposing its ``headers`` and lazily decoded ``records``."""

    def __init__(
        self,
        content: bytes,
        sheet_names: Sequence[str],
        with_dates: bool,
        share: int,
        shares: int,
    ):
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        workbook = self._part("workbook.xml")
        relationships = self._part("_rels/workbook.xml.rels")
        targets_by_id = {rel.get("Id"): rel.attrib["Target"] for rel in relationships}
        targets_by_type = {
            posixpath.basename(rel.get("Type", "")): rel.attrib["Target"]
            for rel in relationships
        }
        sheet_targets = {
            sheet.get("name"): targets_by_id[value]
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
            for attribute, value in sheet.items()
            if attribute.endswith("}id")
        }
        target = next(
            (sheet_targets[name] for name in sheet_names if name in sheet_targets), None
        )
        if target is None:
            raise UnreadableFile(NO_SHEET)
        sheet_members = set(map(_zip_member_name, sheet_targets.values()))
        repeated_bytes = sum(
            part.file_size
            for part in self.archive.infolist()
            if part.filename not in sheet_members
        )
        if shares > 1 and repeated_bytes > _MAX_REPEATED_BYTES:
            raise ValueError("The shared strings are too many for every task to hold")
        shared_strings = self._optional_part(
            targets_by_type.get("sharedStrings", "sharedStrings.xml")
        )
        self.strings = [_text(item) for item in shared_strings]
        self.date_styles = (
            _find_date_style_ids(
                self._optional_part(targets_by_type.get("styles", "styles.xml"))
            )
            if with_dates
            else ()
        )
        uses_1904_epoch = any(
            options.get("date1904") in ("1", "true")
            for options in workbook.iterfind("{*}workbookPr")
        )
        self.epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)

        self.kinds: set[tuple[int, str | None]] = set()
        xml = self.archive.open(_zip_member_name(target))
        if shares > 1:
            xml_blocks = _iter_shard_xml(xml, share, shares)
            xml = SimpleNamespace(read=lambda _: next(xml_blocks, b""))
        rows = self._rows(xml)
        self.headers = next(rows, [])
        self.records = filter(None, rows)
        if shares > 1 and not self.headers:
            raise ValueError("The row that all shares have may be a record")
        self.kinds = {(position, None) for position in range(len(self.headers))}

    def portions(
        self, chunk_size: int = _RECORDS_PER_CHUNK
    ) -> Iterator[pa.RecordBatch]:
        while True:
            records = list(islice(self.records, chunk_size))
            yield pa.record_batch(
                [[self.headers], [records], [list(self.kinds)]], _CHUNK_SCHEMA
            )
            if len(records) < chunk_size:
                return

    def _rows(self, xml: BinaryIO) -> Iterator[list[str | None]]:
        """Yield the sheet's rows, starting with an empty one if the file omits row 1."""
        is_first = True
        for _, element in ElementTree.iterparse(xml):
            if _local_tag_name(element) == "row":
                if is_first and element.get("r", "1") != "1":
                    yield []
                yield self._row(element)
                element.clear()
                is_first = False

    def _row(self, row: Element) -> list[str | None]:
        values, position = {}, -1
        for cell in row:
            position = _column_index(cell.get("r")) if cell.get("r") else position + 1
            for child in cell:
                if _local_tag_name(child) == "is":
                    values[position], kind = _text(child), TEXT
                elif _local_tag_name(child) == "v" and (
                    child.text or cell.get("t") == "str"
                ):
                    values[position], kind = self._value(cell, child.text or "")
                else:
                    continue
                self.kinds.add((position, kind))
        return [values.get(position) for position in range(max(values, default=-1) + 1)]

    def _value(self, cell: Element, raw_value: str) -> tuple[str | None, str | None]:
        match cell.get("t", "n"):
            case "s":
                return self.strings[int(raw_value)], TEXT
            case "b":
                return "true" if raw_value in ("1", "true") else "false", BOOLEAN
            case "e":
                return None, None
            case "n" if (
                cell.get("s") in self.date_styles
                and 0 <= float(raw_value) < (datetime.max - self.epoch).days
            ):
                timestamp = (
                    self.epoch + timedelta(seconds=round(float(raw_value) * 86_400))
                ).isoformat(" ")
                formatted = timestamp.removesuffix(" 00:00:00")
                return formatted, TIME if formatted == timestamp else DATE
            case "n" if float(raw_value).is_integer():
                number = round(Decimal(raw_value))
                return str(number), infer_integer_kind(number)
            case "n":
                return raw_value, FRACTION
        return raw_value, TEXT

    def _part(self, target: str) -> Element:
        return ElementTree.fromstring(self.archive.read(_zip_member_name(target)))

    def _optional_part(self, target: str) -> Element:
        return (
            self._part(target)
            if _zip_member_name(target) in self.archive.namelist()
            else Element("absent")
        )


def _zip_member_name(target: str) -> str:
    """Resolve a workbook relationship target to its ZIP member name."""
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def _local_tag_name(element: Element) -> str:
    return element.tag.rpartition("}")[2]


def _column_index(address: str) -> int:
    """Return the zero-based column index of a cell address: 0 for ``'A1'``, 27 for ``'AB7'``."""
    letters = address.rstrip("0123456789")
    if not (letters.isascii() and letters.isupper() and len(letters) <= 3):
        raise ValueError(f"Not a cell address: {address}")
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1


def _text(item: Element) -> str:
    """Extract plain or rich text, skipping phonetic hints and unescaping control characters such as ``_x000D_``."""
    nodes = [
        node
        for child in item
        for node in (child if _local_tag_name(child) == "r" else [child])
    ]
    text = "".join(node.text or "" for node in nodes if _local_tag_name(node) == "t")
    return (
        re.sub(r"_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _find_date_style_ids(styles: Element) -> set[str]:
    """Return the IDs of the cell styles that format a number as a date or time."""
    date_format_ids = {str(format_id) for format_id in _DATE_FORMAT_IDS}
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        placeholders = re.sub(
            r'"[^"]*"|\[[^]]*]|\\.', "", custom_format.get("formatCode", "")
        )
        if re.search("[dmyhs]", placeholders, re.IGNORECASE):
            date_format_ids.add(custom_format.get("numFmtId"))
    cell_styles = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        str(style_id)
        for style_id, style in enumerate(cell_styles)
        if style.get("numFmtId") in date_format_ids
    }
