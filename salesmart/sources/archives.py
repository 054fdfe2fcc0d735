"""Read and extract archives: Parquet tables that store many small source files, one per row."""

import posixpath
import textwrap
import uuid
from collections.abc import Iterator
from functools import cache, partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, lit, regexp_extract_all, url_decode

from salesmart.operators.sizing import repartition_if_small
from salesmart.sources.files import resolve_filesystem
from salesmart.sources.tables import read_table
from salesmart.storage.folders import make_folder
from salesmart.storage.scratch import new_scratch_path

# Filesystems limit file name length, so the leading parts of a longer name become directory names.
_MAX_NAME_LENGTH = 200


def read_archive(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an archive table as ``file_name`` and binary ``content`` columns."""
    archive_df = read_table(spark, data_dir, table_name)
    return repartition_if_small(
        archive_df.select("file_name", archive_df[1].cast("binary").alias("content"))
    )


def unpack(
    files_df: DataFrame, folder: str | None = None, subfolder: Column | None = None
) -> str:
    """Extract archived files into ``folder`` (a new scratch directory by default) and return its path.

    Executors write the files, each into its ``subfolder`` if given. File names are escaped to prevent
    path traversal; :func:`archived_name` decodes them.
    """
    spark = files_df.sparkSession
    folder = make_folder(spark, folder or new_scratch_path(spark, "files"))
    output_df = files_df.select(
        lit("") if subfolder is None else subfolder, "file_name", "content"
    )
    output_df.mapInArrow(partial(_write_files, folder), "file_name string").write.save(
        format="noop", mode="append"
    )
    return folder


def archived_name(path_col: str) -> Column:
    """Decode an extracted file's original name from its path relative to the output directory."""
    return url_decode(
        array_join(
            regexp_extract_all(path_col, lit("(?:^|/)(?:name|file)-([^/]*)")), ""
        )
    )


def _unpacked_path(file_name: str) -> str:
    # Add a prefix and escape dots so Spark doesn't skip the file as hidden or infer compression from its extension.
    *dir_parts, basename = textwrap.wrap(
        quote(file_name, safe="").replace(".", "%2E"), _MAX_NAME_LENGTH
    ) or [""]
    return posixpath.join(*[f"name-{part}" for part in dir_parts], f"file-{basename}")


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_filesystem(folder)
    ensure_dir = cache(fs.create_dir)
    # Write to a temporary path and then rename, so a failed and retried task leaves no partial output file.
    temp_path = f"{root}/.{uuid.uuid4().hex}"
    for batch in batches:
        for subfolder, file_name, content in zip(*batch.columns):
            path = posixpath.join(
                root, subfolder.as_py(), _unpacked_path(file_name.as_py())
            )
            ensure_dir(posixpath.dirname(path))
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_py() or b"")
            fs.move(temp_path, path)
        yield batch.select(["file_name"])
