"""Read JSON input files with Spark's JSON data source, preserving native JSON types."""

import io
import json
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from typing import TextIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit, posexplode_outer, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from salesmart.functions import finite
from salesmart.operators.headers import header_to_name
from salesmart.sources.files import (
    CHUNK_BYTES,
    MALFORMED,
    UNREADABLE_STATUSES,
    FileSummary,
    FileOpener,
    Paths,
    UnreadableFile,
    inspect_files,
    file_id_filter,
    list_files,
    scan,
)
from salesmart.sources.json_pieces import SPLIT_BYTES, split_large_arrays
from salesmart.sources.schemas import (
    BOOLEAN,
    FRACTION,
    LONG_WHOLE,
    TEXT,
    WHOLE,
    Schema,
    as_struct,
    infer_integer_kind,
    resolve_data_type,
)
from salesmart.storage.scratch import new_scratch_path

# A (key path, value kind) pair. None in the path denotes the elements of an array.
Field = tuple[tuple[str | None, ...], str | None]

_OBJECT, _ARRAY = "object", "array"
_WHITESPACE = " \t\r\n"
_NON_WHITESPACE_PATTERN = re.compile(f"[^{_WHITESPACE}]")
# A decode error this close to the end of the buffer may just be a truncated token.
_MAX_TOKEN_LENGTH = 16
_STRICT_READ_OPTIONS = {
    "allowSingleQuotes": False,
    "allowNonNumericNumbers": False,
    "columnNameOfCorruptRecord": "\0",
}


class _LargeInt(int):
    """An integer that may lose precision as a double."""


_KIND_BY_PYTHON_TYPE = {
    str: TEXT,
    bool: BOOLEAN,
    int: WHOLE,
    _LargeInt: LONG_WHOLE,
    float: FRACTION,
    dict: _OBJECT,
    list: _ARRAY,
    type(None): None,
}


@dataclass(frozen=True)
class JsonFormat:
    """Reader for files containing one object, one array of objects, or JSON Lines if ``line_delimited`` is set.

    Schema inference keeps strings as strings and maps objects to structs and lists to arrays. Values are kept as
    JSON text when their types are mixed, or when a number has more digits than a double or a 64-bit integer can hold.
    Large arrays are read in parallel, in splits of about ``piece_bytes``.
    """

    line_delimited: bool = False
    piece_bytes: int = SPLIT_BYTES

    def examine(self, files: DataFrame) -> DataFrame:
        """Return each file's status, record count and headers (the union of its objects' keys)."""
        return inspect_files(files, partial(_inspect_json, self.line_delimited, False))

    def read(
        self,
        spark: SparkSession,
        paths: Paths,
        schema: Schema = None,
        texts: Collection[str] = (),
    ) -> DataFrame:
        """See :meth:`salesmart.sources.schemas.FileFormat.read`."""
        records, columns = self._scan(spark, paths, schema, texts, with_ids=False)
        return records.select(*columns)

    def read_with_file_ids(
        self, spark: SparkSession, paths: Paths, schema: StructType | str
    ) -> DataFrame:
        """Like :meth:`read`, but include each record's ``file_id``."""
        records, columns = self._scan(spark, paths, schema, (), with_ids=True)
        return records.select("file_id", *columns)

    def _scan(
        self,
        spark: SparkSession,
        paths: Paths,
        schema: Schema,
        texts: Collection[str],
        with_ids: bool,
    ) -> tuple[DataFrame, list[Column]]:
        """Return the records with one field per raw key variant, and expressions that coalesce them into columns."""
        inspect_file = partial(_inspect_json, self.line_delimited, schema is None)
        splits = (
            None
            if self.line_delimited
            else split_large_arrays(spark, paths, inspect_file, self.piece_bytes)
        )
        split_file_ids = splits.file_ids if splits else []
        inspected = inspect_files(
            list_files(spark, paths).filter(~file_id_filter(split_file_ids)),
            inspect_file,
        )
        if splits:
            inspected = inspected.unionByName(splits.examined, allowMissingColumns=True)
        fields, unreadable_ids = _fields_by_column(inspected)
        excluded_ids = [*unreadable_ids, *split_file_ids]
        with_ids = with_ids or bool(excluded_ids)
        schema = _infer_schema(fields, texts) if schema is None else as_struct(schema)
        raw_schema, columns = StructType(), []
        for column in schema:
            values = []
            for key in sorted({path[0] for path, _ in fields[column.name.lower()]}):
                value = col(f"_{len(raw_schema)}")
                values.append(
                    finite(value) if isinstance(column.dataType, DoubleType) else value
                )
                raw_schema.add(key, column.dataType)
            columns.append(
                coalesce(*values, lit(None).cast(column.dataType)).alias(column.name)
            )

        def read_records(session: SparkSession) -> DataFrame:
            records = scan(
                session,
                paths,
                "json",
                raw_schema,
                with_ids,
                multiLine=not self.line_delimited,
                **_STRICT_READ_OPTIONS,
            )
            unsplit = records.toDF(
                *[f"_{i}" for i in range(len(raw_schema))], "file_id"
            ).filter(~file_id_filter(excluded_ids))
            return (
                unsplit.union(splits.scan(session, raw_schema, **_STRICT_READ_OPTIONS))
                if splits
                else unsplit
            )

        if len({key.lower() for key in raw_schema.names}) == len(raw_schema):
            return read_records(spark), columns
        # Keys that differ only in case need a case-sensitive session. Use a new one to avoid changing the caller's.
        case_sensitive_session = spark.newSession()
        scratch_path = new_scratch_path(spark, "records")
        case_sensitive_session.conf.set("spark.sql.caseSensitive", "true")
        read_records(case_sensitive_session).write.parquet(scratch_path)
        return spark.read.parquet(scratch_path), columns


def _fields_by_column(inspected: DataFrame) -> tuple[dict[str, list[Field]], list[int]]:
    """Return the fields by lowercase column name, ordered by average position, and the IDs of unreadable files."""
    unreadable_id = when(
        col("status").isin(*UNREADABLE_STATUSES), col("file_id")
    ).alias("unreadable")
    exploded = inspected.select(
        unreadable_id, posexplode_outer("kinds").alias("position", "field")
    )
    rows = (
        exploded.groupBy("unreadable", "field")
        .agg(avg("position").alias("position"))
        .collect()
    )
    fields = defaultdict(list)
    for row in sorted(
        (row for row in rows if row.field),
        key=lambda row: (row.position, str(row.field)),
    ):
        fields[_column_name(row.field.path[0]).lower()].append(
            (tuple(row.field.path), row.field.kind)
        )
    return fields, [row.unreadable for row in rows if row.unreadable is not None]


def _column_name(key: str) -> str:
    return header_to_name(key) or "_c0"


def _infer_schema(
    fields: dict[str, list[Field]], string_columns: Collection[str]
) -> StructType:
    schema = StructType()
    for name, column_fields in fields.items():
        data_type = (
            StringType()
            if name in string_columns
            else _infer_type([(path[1:], kind) for path, kind in column_fields])
        )
        schema.add(min(_column_name(path[0]) for path, _ in column_fields), data_type)
    return schema


def _infer_type(fields: Iterable[Field]) -> DataType:
    """Infer a Spark type recursively. Empty or case-conflicting structs become strings, as tables can't store them."""
    kinds, children = set(), defaultdict(list)
    for path, kind in fields:
        if path:
            children[path[0]].append((path[1:], kind))
        elif kind:
            kinds.add(kind)
    if kinds == {_ARRAY}:
        return ArrayType(_infer_type(children[None]))
    if kinds == {_OBJECT} and 0 < len(children) == len(
        {key.lower() for key in children}
    ):
        return StructType(
            [
                StructField(key, _infer_type(subfields))
                for key, subfields in sorted(children.items())
            ]
        )
    return resolve_data_type(kinds)


def _inspect_json(
    line_delimited: bool, typed: bool, open_file: FileOpener
) -> FileSummary:
    """Validate a file one object at a time, collecting its keys and, if ``typed``, the kinds of all its values."""
    number_parsers = (
        {"parse_int": _parse_int, "parse_float": _parse_float} if typed else {}
    )
    decoder = json.JSONDecoder(parse_constant=_raise_unexpected, **number_parsers)
    n_records, keys, collector = 0, {}, _FieldCollector()
    with io.TextIOWrapper(open_file(), "utf-8-sig") as text:
        try:
            for record in (
                _decode_json_lines(text, decoder)
                if line_delimited
                else _IncrementalJsonReader(text, decoder).values()
            ):
                if not isinstance(record, dict):
                    _raise_unexpected(type(record).__name__)
                n_records += 1
                keys |= record
                if typed:
                    collector.add_within(record, ())
        except (ValueError, ArithmeticError, RecursionError) as error:
            raise UnreadableFile(MALFORMED) from error
    return FileSummary(
        n_records,
        list(keys),
        list(collector.found) if typed else [([key], None) for key in keys],
    )


def _raise_unexpected(found: str) -> None:
    raise ValueError(f"Unexpected {found}")


def _parse_int(digits: str) -> int | str:
    number = int(digits)
    kind = infer_integer_kind(number)
    return (
        number if kind == WHOLE else _LargeInt(number) if kind == LONG_WHOLE else digits
    )


def _parse_float(digits: str) -> float | str:
    number = float(digits)
    return (
        number
        if repr(number) == digits or Decimal(repr(number)) == Decimal(digits)
        else digits
    )


def _decode_json_lines(text: TextIO, decoder: json.JSONDecoder) -> Iterator[object]:
    return (decoder.decode(line) for line in text if line.strip(_WHITESPACE))


class _FieldCollector:
    """Collects the distinct fields of JSON values in first-seen order."""

    def __init__(self):
        self.found: dict[Field, None] = {}
        self._layouts = set()

    def add_within(self, value: dict | list, path: tuple) -> None:
        is_object = isinstance(value, dict)
        types = (
            tuple(map(type, value.values()))
            if is_object
            else tuple(set(map(type, value)))
        )
        keys = tuple(value) if is_object else (None,) * len(types)
        if (path, keys, types) not in self._layouts:
            self._layouts.add((path, keys, types))
            self.found |= {
                ((*path, key), _KIND_BY_PYTHON_TYPE[py_type]): None
                for key, py_type in zip(keys, types)
            }
        if dict in types or list in types:
            for key, child in (
                value.items() if is_object else ((None, element) for element in value)
            ):
                if isinstance(child, (dict, list)):
                    self.add_within(child, (*path, key))


class _IncrementalJsonReader:
    """Decodes a JSON document one element at a time. Unlike Spark, it rejects trailing content."""

    def __init__(self, text: TextIO, decoder: json.JSONDecoder):
        self._text = text
        self._decoder = decoder
        self._buffer = ""
        self._at = 0

    def values(self) -> Iterator[object]:
        if not self._skip("["):
            yield self._value()
        elif not self._skip("]"):
            yield self._value()
            while self._skip(","):
                yield self._value()
            if not self._skip("]"):
                _raise_unexpected("end of the array")
        if self._next_sign():
            _raise_unexpected("text after the document")

    def _value(self) -> object:
        self._next_sign()
        while True:
            try:
                value, self._at = self._decoder.raw_decode(self._buffer, self._at)
                return value
            except json.JSONDecodeError as error:
                maybe_truncated = error.pos + _MAX_TOKEN_LENGTH > len(
                    self._buffer
                ) or error.msg.startswith("Unterminated")
                if not maybe_truncated or not self._read_on():
                    raise

    def _skip(self, char: str) -> bool:
        is_next = self._next_sign() == char
        self._at += is_next
        return is_next

    def _next_sign(self) -> str:
        while not (match := _NON_WHITESPACE_PATTERN.search(self._buffer, self._at)):
            self._at = len(self._buffer)
            if not self._read_on():
                return ""
        self._at = match.start()
        return match[0]

    def _read_on(self) -> bool:
        remainder = self._buffer[self._at :]
        self._buffer, self._at = (
            remainder + self._text.read(max(CHUNK_BYTES, len(remainder))),
            0,
        )
        return len(self._buffer) > len(remainder)
