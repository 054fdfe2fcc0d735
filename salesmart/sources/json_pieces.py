"""Split large JSON arrays, since Spark's JSON data source loads a whole document into one task's memory.

Each task finds the element boundaries in its byte range heuristically and validates those elements as a standalone
array. The first split starts at the beginning of the file, so if every split is well-formed, all boundaries were
correct and the file is well-formed too. Otherwise, the file falls back to being inspected and read unsplit.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    every,
    explode,
    flatten,
    lit,
    sequence,
    sort_array,
    struct,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from salesmart.sources.files import (
    INSPECTION_SCHEMA,
    FileSummary,
    FileOpener,
    Paths,
    UnreadableFile,
    list_large_files,
    resolve_filesystem,
    make_file_opener,
)
from salesmart.storage.folders import make_folder
from salesmart.storage.scratch import materialize, new_scratch_path

SPLIT_BYTES = 16 * 2**20

# Files up to this multiple of the split size are read unsplit.
_SPLIT_THRESHOLD_FACTOR = 4
_WINDOW_BYTES = 2**18
_OBJECT_BOUNDARY_PATTERN = re.compile(r"\}[ \t\r\n]*(,)[ \t\r\n]*(?=\{)")
_COMMA_PATTERN = re.compile(r"[ \t\r\n]*,[ \t\r\n]*")
# Well-formed JSON never contains this character, so each split is read as one line with its newlines intact.
_RECORD_SEPARATOR = "\x1e"
_SPLIT_SCHEMA = pa.schema(
    [("file_id", pa.int64()), ("start", pa.int64()), INSPECTION_SCHEMA.field("kinds")]
)


@dataclass(frozen=True)
class SplitFiles:
    """Files whose splits are stored in ``folder``. ``examined`` holds each file's ``file_id`` and ``kinds``."""

    folder: str
    file_ids: list[int]
    examined: DataFrame

    def scan(
        self, spark: SparkSession, schema: StructType, **options: object
    ) -> DataFrame:
        """Read the splits with ``schema``, appending the source file's ``file_id`` as the last column."""
        folders = [f"{self.folder}/{file_id}" for file_id in self.file_ids]
        records = spark.read.load(
            folders, "json", schema, lineSep=_RECORD_SEPARATOR, **options
        )
        file_name = records.metadataColumn("_metadata")["file_name"]
        return records.select(
            "*", substring_index(file_name, "_", 1).cast("long").alias("file_id")
        )


def split_large_arrays(
    spark: SparkSession,
    paths: Paths,
    examine: Callable[[FileOpener], FileSummary],
    piece_bytes: int = SPLIT_BYTES,
) -> SplitFiles | None:
    """Write large, well-formed JSON arrays to scratch space as compressed splits. Return None if there are none."""
    files = list_large_files(spark, paths, _SPLIT_THRESHOLD_FACTOR * piece_bytes)
    if files is None:
        return None
    folder = make_folder(spark, new_scratch_path(spark, "pieces"))
    start_offsets = explode(sequence(lit(0), col("length") - 1, lit(piece_bytes)))
    byte_ranges = files.withColumn("start", start_offsets).repartition(
        2 * spark.sparkContext.defaultParallelism
    )
    splits = byte_ranges.mapInArrow(
        partial(_write_splits, folder, examine, piece_bytes),
        from_arrow_schema(_SPLIT_SCHEMA),
    )
    ordered_kinds = sort_array(collect_list(struct("start", "kinds")))["kinds"]
    file_results = splits.groupBy("file_id").agg(
        array_distinct(flatten(ordered_kinds)).alias("kinds"),
        every(col("kinds").isNotNull()).alias("is_sound"),
    )
    valid_files = materialize(file_results.where("is_sound").drop("is_sound"))
    file_ids = [row.file_id for row in valid_files.select("file_id").collect()]
    return SplitFiles(folder, file_ids, valid_files) if file_ids else None


def _write_splits(
    folder: str,
    examine: Callable[[FileOpener], FileSummary],
    piece_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_filesystem(folder)
    for byte_range in (
        byte_range for batch in batches for byte_range in batch.to_pylist()
    ):
        with make_file_opener(byte_range)() as file:
            split = _read_split(
                file, byte_range["start"], byte_range["start"] + piece_bytes
            )
        if not split:
            continue
        try:
            kinds = examine(partial(pa.BufferReader, split)).kinds
        except UnreadableFile:
            kinds = None
        else:
            # Write to a temporary file and rename it when complete, so rerunning a task is idempotent.
            parent = f"{root}/{byte_range['file_id']}"
            temp_path = f"{parent}/.{uuid.uuid4().hex}"
            fs.create_dir(parent)
            with fs.open_output_stream(temp_path, compression="zstd") as stream:
                stream.write(split)
            fs.move(
                temp_path,
                f"{parent}/{byte_range['file_id']}_{byte_range['start']}.json.zst",
            )
        yield pa.RecordBatch.from_pylist([byte_range | {"kinds": kinds}], _SPLIT_SCHEMA)


def _read_split(file: pa.NativeFile, start: int, stop: int) -> bytes:
    """Read from the first split point at or after ``start`` to the first at or after ``stop``, as a JSON array."""
    split_start = _find_next_split_point(file, start, stop) if start else -1
    if split_start is None:
        return b""
    step = stop - start
    split_points = (
        _find_next_split_point(file, offset, offset + step)
        for offset in range(stop, file.size(), step)
    )
    split_end = next(
        (point for point in split_points if point is not None), file.size()
    )
    if split_end - split_start > (_SPLIT_THRESHOLD_FACTOR + 1) * step:
        # Too large to hold in memory. Return an unclosed array so validation fails and the file is read unsplit.
        return b"["
    return (
        b"[" * (start > 0)
        + file.read_at(split_end - split_start - 1, split_start + 1)
        + b"]" * (split_end < file.size())
    )


def _find_next_split_point(file: pa.NativeFile, start: int, stop: int) -> int | None:
    """Return the offset of the first comma in a byte range that appears to separate top-level array elements."""
    for offset in range(start, min(stop, file.size()), _WINDOW_BYTES):
        # Latin-1 maps one byte to one character, and no byte of a multibyte UTF-8 sequence is JSON syntax.
        window = file.read_at(
            min(3 * _WINDOW_BYTES, file.size() - offset), offset
        ).decode("latin-1")
        cursor = 0
        while (
            boundary := _OBJECT_BOUNDARY_PATTERN.search(window, cursor)
        ) and boundary.start(1) < min(_WINDOW_BYTES, stop - offset):
            cursor = _find_elements_end(window, boundary.end())
            if (
                cursor - boundary.end() >= _WINDOW_BYTES
                or window[cursor:].strip() == "]"
            ):
                return offset + boundary.start(1)
            if not window[cursor:].lstrip().startswith("]"):
                cursor = boundary.end()
    return None


def _find_elements_end(text: str, offset: int) -> int:
    """Return the end offset of the run of comma-separated JSON values starting at ``offset``."""
    decoder = json.JSONDecoder()
    while True:
        try:
            _, offset = decoder.raw_decode(text, offset)
        except (ValueError, RecursionError):
            return offset
        if not (comma := _COMMA_PATTERN.match(text, offset)):
            return offset
        offset = comma.end()
