"""Per-format readers that load a file or folder into a DataFrame with normalized column names.

Headers may drift between files, and malformed files produce no rows. An explicit schema must use normalized names.
If none is given, the schema is inferred from all values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.csv_files import CsvFormat
from salesmart.sources.json_files import JsonFormat
from salesmart.sources.schemas import Schema
from salesmart.sources.workbooks import DEFAULT_SHEETS, WorkbookFormat


def read_json(
    spark: SparkSession, path: str, schema: Schema = None, line_delimited: bool = False
) -> DataFrame:
    """Read JSON files that each contain an object or an array of objects, or JSON Lines if ``line_delimited``."""
    return JsonFormat(line_delimited).read(spark, path, schema)


def read_csv(
    spark: SparkSession, path: str, schema: Schema = None, escape: str = "\\"
) -> DataFrame:
    """Read CSV files with a header row and multiline quoted fields. Pass ``escape='"'`` for doubled quotes."""
    return CsvFormat(escape).read(spark, path, schema)


def read_workbooks(
    spark: SparkSession,
    path: str,
    schema: Schema = None,
    sheets: Sequence[str] = DEFAULT_SHEETS,
) -> DataFrame:
    """Read the first of ``sheets`` that exists in each XLSX file."""
    return WorkbookFormat(tuple(sheets)).read(spark, path, schema)
