"""Inspect incoming CSV files and read them with Spark's CSV data source."""

import codecs
import csv
import io
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    size,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from salesmart.operators.lookup import lookup_join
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
from salesmart.sources.schemas import (
    Schema,
    as_struct,
    select_columns_by_header,
    select_columns_by_position,
    infer_schema,
    infer_string_kind,
    normalize_headers,
    with_column_positions,
)
from salesmart.storage.scratch import materialize

_CR_AT_FIELD_END = re.compile(b'\r[",\r]')


@dataclass(frozen=True)
class CsvFormat:
    """CSV with a header row and LF or CRLF line endings. Blank lines are skipped, and empty fields are null.

    A double-quoted field may contain commas and line breaks. Within it, ``escape`` escapes a quote or itself; set
    it to the quote character for files that double their quotes. A file with an unterminated quote is malformed.
    With ``by_position``, fields map to an explicit schema by position and header names are ignored.
    """

    escape: str = "\\"
    by_position: bool = False

    def examine(self, files_df: DataFrame) -> DataFrame:
        """Inspect each file and add its status, record count and headers."""
        return inspect_files(files_df, partial(_inspect_csv, self.escape))

    def read(
        self,
        spark: SparkSession,
        paths: Paths,
        schema: Schema = None,
        string_cols: Collection[str] = (),
    ) -> DataFrame:
        """See :meth:`salesmart.sources.schemas.FileFormat.read`."""
        inspected_df = self.examine(list_files(spark, paths))
        if schema is not None and self.by_position:
            schema = as_struct(schema)
            return select_columns_by_position(
                self._scan(paths, inspected_df, len(schema), with_ids=False), schema
            )
        inspected_df = materialize(inspected_df)
        raw_df = self._scan(paths, inspected_df, 1, with_ids=True)
        headers_df = normalize_headers(inspected_df.select("file_id", "headers"))
        records_df = raw_df.selectExpr("file_id", "array(* EXCEPT (file_id)) AS record")
        schema = (
            _infer_schema(records_df, headers_df, string_cols)
            if schema is None
            else as_struct(schema)
        )
        return select_columns_by_header(
            lookup_join(
                records_df, with_column_positions(headers_df, schema), "file_id"
            ),
            schema,
        )

    def _scan(
        self, paths: Paths, inspected_df: DataFrame, min_columns: int, with_ids: bool
    ) -> DataFrame:
        """Scan the readable files into enough string columns for the widest header, and at least ``min_columns``."""
        is_readable = ~col("status").isin(*UNREADABLE_STATUSES)
        layout_cols = ["layout.line_end", "layout.starts_blank"]
        is_standard = is_readable & col(layout_cols[0]).isNull() & ~col(layout_cols[1])
        groups = inspected_df.groupBy(
            is_readable.alias("is_readable"), *layout_cols
        ).agg(
            collect_list(when(~is_standard, col("file_id"))).alias("unusual"),
            F.max(size("headers")).alias("width"),
            F.max("layout.most_fields").alias("most_fields"),
        )
        groups = groups.collect()
        n_columns = max([min_columns, *[group.width or 0 for group in groups]])
        raw_schema = StructType(
            [StructField(f"_{i}", StringType()) for i in range(n_columns)]
        )
        max_columns = max([n_columns, *[group.most_fields or 0 for group in groups]])
        options = {
            "header": True,
            "multiLine": True,
            "escape": self.escape,
            "maxColumns": max_columns,
        }
        nonstandard_ids = [file_id for group in groups for file_id in group.unusual]
        with_ids = with_ids or bool(nonstandard_ids)

        def read_group(
            file_filter: Column,
            line_sep: str | None = None,
            has_leading_blank: bool = False,
        ) -> DataFrame:
            df = scan(
                inspected_df.sparkSession,
                paths,
                "csv",
                raw_schema,
                with_ids,
                lineSep=line_sep or "\n",
                **options,
            )
            df = (
                df.filter(file_filter)
                if line_sep
                else _strip_carriage_returns(df.filter(file_filter), raw_schema.names)
            )
            return _drop_header_records(df) if has_leading_blank else df

        standard_df = read_group(~file_id_filter(nonstandard_ids))
        nonstandard_groups = [
            group for group in groups if group.is_readable and group.unusual
        ]
        return reduce(
            DataFrame.union,
            [
                read_group(file_id_filter(g.unusual), g.line_end, g.starts_blank)
                for g in nonstandard_groups
            ],
            standard_df,
        )


def _strip_carriage_returns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Strip the trailing CR left by splitting CRLF records on LF, and drop blank lines, which parse as a lone CR."""
    trim_exprs = map(
        "if(endswith({0}, '\\r'), nullif(left({0}, length({0}) - 1), ''), {0}) AS {0}".format,
        columns,
    )
    return df.filter(~col(columns[0]).eqNullSafe("\r")).selectExpr(
        *trim_exprs, "file_id"
    )


def _drop_header_records(df: DataFrame) -> DataFrame:
    """Drop each file's first record, which is the real header when Spark parsed a blank line as the header."""
    indexed_df = materialize(df.withColumn("serial", monotonically_increasing_id()))
    header_ids_df = indexed_df.groupBy("file_id").agg(F.min("serial").alias("serial"))
    return indexed_df.join(header_ids_df, "serial", "left_anti").drop("serial")


def _infer_schema(
    records_df: DataFrame, headers_df: DataFrame, string_cols: Collection[str]
) -> StructType:
    """Infer the schema from all values, without sampling. Columns from header-only files are included."""
    cells_df = records_df.select(
        "file_id", posexplode_outer("record").alias("position", "text")
    )
    types_df = cells_df.select(
        "file_id", "position", infer_string_kind(col("text")).alias("kind")
    ).distinct()
    columns_df = headers_df.select(
        "file_id", posexplode("names").alias("position", "name")
    )
    return infer_schema(
        columns_df.join(types_df, ["file_id", "position"], "left"), string_cols
    )


def _inspect_csv(escape: str, open_file: FileOpener) -> FileSummary:
    """Summarize a CSV file, masking quoted fields to count records and detect an unterminated quote."""
    escape_pattern = re.escape(escape)
    plain_chars = f'[^"{escape_pattern}]*+'
    escape_seq = '""' if escape == '"' else f"{escape_pattern}."
    quoted_pattern = re.compile(
        rf'"(?<![^,\n]"){plain_chars}(?:(?:{escape_seq}|","){plain_chars})*+"?'.encode(),
        re.DOTALL,
    )
    n_lines = 0
    max_commas = 0
    in_quotes = False
    line_seps = set()
    may_have_trailing_cr = False
    with open_file() as stream:
        for chunk in _iter_line_aligned_chunks(stream):
            masked_chunk = quoted_pattern.sub(
                b"-", b'"' + chunk if in_quotes else chunk
            )
            *lines, partial_line = masked_chunk.split(b"\n")
            n_lines += len(lines) - lines.count(b"") - lines.count(b"\r")
            max_commas = max(max_commas, max_commas * in_quotes + chunk.count(b","))
            n_crlf = masked_chunk.count(b"\r\n")
            line_seps |= {
                sep for sep, n in (("\r\n", n_crlf), ("\n", len(lines) - n_crlf)) if n
            }
            may_have_trailing_cr = may_have_trailing_cr or bool(
                _CR_AT_FIELD_END.search(chunk)
            )
            in_quotes = bool(partial_line)
    if in_quotes:
        raise UnreadableFile(MALFORMED)
    # Spark splits records on a single line separator. LF also handles CRLF, unless a value itself ends in CR.
    line_sep = line_seps.pop() if may_have_trailing_cr and len(line_seps) == 1 else None
    header, has_leading_blank = _read_header(escape, line_sep or "\n", open_file)
    return FileSummary(
        max(n_lines - 1, 0),
        header,
        layout=(max_commas + 1, line_sep, has_leading_blank),
    )


def _iter_line_aligned_chunks(stream: BinaryIO) -> Iterator[bytes]:
    """Yield chunks that end on a line boundary. An unterminated last line gets the previous line's separator."""
    remainder = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    line_sep = b"\n"
    while chunk := stream.read(max(CHUNK_BYTES, len(remainder))):
        lines, line_break, remainder = (remainder + chunk).rpartition(b"\n")
        if line_break:
            line_sep = b"\r\n" if lines.endswith(b"\r") else b"\n"
            yield lines + line_break
    yield remainder + line_sep


def _read_header(
    escape: str, line_sep: str, open_file: FileOpener
) -> tuple[list[str], bool]:
    """Return the header and whether it is preceded by a blank line that is non-empty when split on ``line_sep``."""
    dialect = {} if escape == '"' else {"doublequote": False, "escapechar": escape}
    with io.TextIOWrapper(open_file(), "utf-8", errors="replace", newline="") as stream:
        has_leading_blank = False
        while (line := stream.readline()).removeprefix("\ufeff") in ("\n", "\r\n"):
            has_leading_blank |= line != line_sep
        try:
            return (
                next(
                    csv.reader(chain([line.removeprefix("\ufeff")], stream), **dialect),
                    [],
                ),
                has_leading_blank,
            )
        except csv.Error as error:
            raise UnreadableFile(MALFORMED) from error
