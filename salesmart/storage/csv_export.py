"""Write and read reports as CSV files, preserving row order."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from salesmart.operators.ordered import SLICE_COLUMN, with_running_sums
from salesmart.storage.folders import list_folder

# Escape quotes by doubling, as spreadsheets expect, and write nulls as "null" to distinguish them from empty strings.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "null",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Matches the folder entries left by a completed or interrupted export.
_EXPORT_FILE_PATTERN = re.compile(r"part-.*\.csv|_SUCCESS|_temporary|\..*\.crc")


def write_report(report: DataFrame, folder: str) -> None:
    """Overwrite the export in ``folder``. A large report spans several part files, whose names sort in row order.

    Raise ``FileExistsError`` and leave the folder unchanged if it contains anything other than a previous export.
    """
    for name in list_folder(report.sparkSession, folder):
        if not _EXPORT_FILE_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"{folder} holds {name}, which is not part of an export"
            )
    report.write.csv(folder, mode="overwrite", **_CSV_OPTIONS)


def read_report(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read an export, adding a ``position`` column that :func:`with_line_numbers` uses to recover row order."""
    # Each file is read sequentially by a single task, so the generated IDs increase with the position in the file.
    position = struct(
        "_metadata.file_name", monotonically_increasing_id().alias("serial")
    )
    return spark.read.csv(folder, schema, multiLine=True, **_CSV_OPTIONS).withColumn(
        "position", position
    )


def with_line_numbers(records: DataFrame, *report_keys: str) -> DataFrame:
    """Replace ``position`` with ``line_no``, a 1-based row number across all files of each report."""
    sliced = records.withColumns(
        {SLICE_COLUMN: col("position.file_name"), "lines": lit(1)}
    )
    numbered = with_running_sums(sliced, report_keys, ["position.serial"], ["lines"])
    return numbered.select(
        col("running_lines").alias("line_no"), *records.drop("position").columns
    )
