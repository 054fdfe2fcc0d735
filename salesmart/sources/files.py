"""List source files and inspect each one before its records are read.

Header names and order vary by sender, and some files are corrupt. Spark's JSON and CSV data sources assume a
single layout and can't reject an entire file. An inspection pass therefore streams through the files and emits one
summary row per file, which tells the Spark readers which headers to expect and which files to skip.

A *files* DataFrame has ``file_name`` and either a ``path`` or, for archives, binary ``content``. Inspection adds:

* ``status``: one of the constants below
* ``n_records``: 0 unless the status is ``ok``
* ``headers``: the raw headers of a readable file
* ``kinds``: for JSON, each key ``path`` that holds a value and, if requested, the value's ``kind``
* ``layout``: for CSV, the file properties needed to configure Spark's reader
"""

import posixpath
import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import partial
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    substr,
    substring_index,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from salesmart.operators.sizing import estimate_size_bytes, repartition_if_small
from salesmart.storage.folders import make_folder, get_modification_times

OK = "ok"
NO_RECORDS = "no_records"
EMPTY = "empty"
MALFORMED = "malformed"
NO_SHEET = "no_sheet"
# Spark skips files and directories whose names start with a dot or underscore, and files still being copied.
HIDDEN = "hidden"
UNREADABLE_STATUSES = (EMPTY, MALFORMED, NO_SHEET, HIDDEN)

CHUNK_BYTES = 2**20

# One or more file paths, directories or glob patterns.
Paths = str | list[str]
# Opens a new stream for the file on each call.
FileOpener = Callable[[], BinaryIO]

_HIDDEN_PATH_PATTERN = re.compile(r"/\.|/_[^/=]*(/|$)|\._COPYING_(/|$)")
_COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".zst")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_STRING_LIST_TYPE = pa.list_(pa.string())
INSPECTION_SCHEMA = pa.schema(
    {
        "status": pa.string(),
        "n_records": pa.int64(),
        "headers": _STRING_LIST_TYPE,
        "kinds": pa.list_(pa.struct({"path": _STRING_LIST_TYPE, "kind": pa.string()})),
        "layout": pa.struct(
            {
                "most_fields": pa.int64(),
                "line_end": pa.string(),
                "starts_blank": pa.bool_(),
            }
        ),
    }
)


class FileSummary(NamedTuple):
    """Inspection result for a readable file."""

    n_records: int
    headers: Sequence[str | None]
    kinds: Sequence[tuple[Sequence[str | None], str | None]] = ()
    layout: tuple[int, str | None, bool] | None = None


class UnreadableFile(Exception):
    """Raised when a file's content is unreadable. The first argument is the status that gives the reason."""


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """List the files Spark would read, each with a ``file_id``. Empty and hidden files are excluded."""
    files_df = spark.read.load(
        paths, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    # Repartition to avoid skew: given many small files, Spark packs all the largest ones into the first task.
    return repartition_if_small(
        files_df.select(
            substring_index("path", "/", -1).alias("file_name"),
            "path",
            file_id(files_df),
        )
    )


def list_large_files(
    spark: SparkSession, paths: Paths, threshold_bytes: int
) -> DataFrame | None:
    """Return the uncompressed :func:`list_files` entries over ``threshold_bytes`` with their ``length``, or None."""
    files_df = spark.read.load(
        paths, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    if estimate_size_bytes(files_df) <= threshold_bytes:
        return None
    is_compressed = concat(lit("."), substring_index("path", ".", -1)).isin(
        *_COMPRESSED_EXTENSIONS
    )
    large_df = files_df.select("path", "length", file_id(files_df)).where(
        (col("length") > threshold_bytes) & ~is_compressed
    )
    return None if large_df.isEmpty() else large_df


def list_all_files(spark: SparkSession, path: str) -> DataFrame:
    """List every file under ``path``, with an ``is_hidden`` flag for those Spark treats as hidden."""
    roots = list(get_modification_times(spark, path))
    if not roots:
        raise FileNotFoundError(f"Nothing lies at {path}")
    listing_df = spark.createDataFrame(pa.table({"root": roots})).mapInArrow(
        _walk_directories, "path string, is_hidden boolean"
    )
    files_df = listing_df.repartition(spark.sparkContext.defaultParallelism, "path")
    return files_df.select(substring_index("path", "/", -1).alias("file_name"), "*")


def stream_files(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream the files arriving in ``folder``. Like :func:`list_files`, but ``file_name`` is the relative path.

    ``options`` such as ``maxFilesPerTrigger`` are passed to the stream reader.
    """
    folder = make_folder(spark, folder)
    files_df = spark.readStream.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True, **options
    )
    return files_df.select(
        substr("path", lit(len(folder) + 2)).alias("file_name"),
        "path",
        file_id(files_df),
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def file_id(source_df: DataFrame) -> Column:
    """Hash each row's source file path into an ID that is consistent across data sources."""
    return xxhash64(source_df.metadataColumn("_metadata")["file_path"]).alias("file_id")


def scan(
    spark: SparkSession,
    paths: Paths,
    file_format: str,
    schema: StructType,
    with_ids: bool,
    **options: object,
) -> DataFrame:
    """Read files with a Spark data source, returning the columns of ``schema`` followed by ``file_id``.

    The ID is null unless ``with_ids`` is set: Spark copies referenced file metadata to every row, even if unused.
    """
    df = spark.read.load(
        paths, file_format, schema, recursiveFileLookup=True, **options
    )
    return df.select(
        "*", file_id(df) if with_ids else lit(None).cast("long").alias("file_id")
    )


def file_id_filter(file_ids: Collection[int]) -> Column:
    """Build a predicate that restricts a :func:`scan` to the given source files.

    The IDs are inlined in the query plan, which already holds Spark's file index, so Spark can prune the files
    that don't match. Pruned files are never opened, and no join between records and files is needed.
    """
    return (
        expr(f"file_id IN ({', '.join(map(str, file_ids))})")
        if file_ids
        else lit(False)
    )


def inspect_files(
    files_df: DataFrame, examine: Callable[[FileOpener], FileSummary]
) -> DataFrame:
    """Run ``examine`` on each file and append the results. Archived files retain ``content`` only if unreadable."""
    schema = StructType([*files_df.schema, *from_arrow_schema(INSPECTION_SCHEMA)])
    return files_df.mapInArrow(partial(_inspect_batches, examine), schema)


def make_file_opener(file_row: dict) -> FileOpener:
    """Return an opener for one row of a files DataFrame. Like Spark, it infers compression from the extension."""
    if file_row.get("path") is None:
        return partial(pa.BufferReader, file_row["content"] or b"")
    fs, path = resolve_filesystem(file_row["path"])
    return partial(
        (
            fs.open_input_stream
            if path.endswith(_COMPRESSED_EXTENSIONS)
            else fs.open_input_file
        ),
        path,
    )


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and the path within it."""
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def iter_batch_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Iterate over the rows of a record batch, converting them to dicts one at a time."""
    return (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch)))


def read_file_chunks(
    files_df: DataFrame, piece_bytes: int = 16 * CHUNK_BYTES
) -> DataFrame:
    """Read each file's ``content`` in chunks, one row per ``piece``, to keep row size bounded."""
    schema = (
        StructType([*files_df.drop("content").schema])
        .add("piece", "long")
        .add("content", "binary")
    )
    return files_df.mapInArrow(partial(_read_chunk_batches, piece_bytes), schema)


def _inspect_batches(
    examine: Callable[[FileOpener], FileSummary], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        inspected_rows = [
            file_row | _inspect_file(file_row, examine)
            for file_row in iter_batch_rows(batch)
        ]
        yield pa.RecordBatch.from_pylist(
            inspected_rows, pa.unify_schemas([batch.schema, INSPECTION_SCHEMA])
        )


def _inspect_file(file_row: dict, examine: Callable[[FileOpener], FileSummary]) -> dict:
    open_file = make_file_opener(file_row)
    try:
        with open_file() as stream:
            if not stream.read(1):
                raise UnreadableFile(EMPTY)
        if file_row.get("is_hidden"):
            raise UnreadableFile(HIDDEN)
        summary = examine(open_file)
    except UnreadableFile as unreadable_error:
        return {"status": unreadable_error.args[0], "n_records": 0}
    except OSError as error:
        # Arrow raises OSError for both corrupt compressed data and storage failures. The latter must fail the task.
        if not re.search("inflate|compress", str(error)):
            raise
        return {"status": MALFORMED, "n_records": 0}
    return {
        "status": OK if summary.n_records else NO_RECORDS,
        "content": None,
        **summary._asdict(),
    }


def _walk_directories(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for root in (root for batch in batches for root in batch["root"].to_pylist()):
        fs, base_path = resolve_filesystem(root)
        root_info = fs.get_file_info(base_path)
        entries = (
            [root_info]
            if root_info.is_file
            else fs.get_file_info(FileSelector(base_path, recursive=True))
        )
        rel_paths = [
            info.path.removeprefix(base_path) for info in entries if info.is_file
        ]
        hidden_flags = [
            bool(
                _HIDDEN_PATH_PATTERN.search(path or f"/{posixpath.basename(base_path)}")
            )
            for path in rel_paths
        ]
        if rel_paths:
            yield pa.record_batch(
                {"path": [root + path for path in rel_paths], "is_hidden": hidden_flags}
            )


def _read_chunk_batches(
    piece_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata_fields = [field for field in batch.schema if field.name != "content"]
        schema = pa.schema(
            [*metadata_fields, ("piece", pa.int64()), ("content", pa.binary())]
        )
        for file_row in iter_batch_rows(batch):
            with make_file_opener(file_row)() as stream:
                chunk_index, content = 0, stream.read(piece_bytes) or file_row.get(
                    "content", b""
                )
                while content or not chunk_index:
                    yield pa.RecordBatch.from_pylist(
                        [file_row | {"piece": chunk_index, "content": content}], schema
                    )
                    chunk_index, content = chunk_index + 1, stream.read(piece_bytes)
