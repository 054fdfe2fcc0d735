"""Table management for a single database in the Spark catalog."""

import json
import logging
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, format_string, lit

from salesmart.functions.columns import quoted
from salesmart.storage.folders import (
    find_glob_match,
    exists,
    make_folder,
    get_modification_times,
)
from salesmart.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

YEAR = "year"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
BLUE_GREEN_SLOTS = ("blue", "green")

# The values (integer or null) of a table's partition columns.
Partition = tuple[int | None, ...]

# A partition is compacted when it has many files and their average size is below this threshold.
_SMALL_FILE_BYTES = 16 * 2**20
# Unless the session sets this key, tables use Zstandard, which compresses much better than Spark's default codec.
_PARQUET_CODEC = "spark.sql.parquet.compression.codec"
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class SchemaChangeError(ValueError):
    """Raised when a write is rejected because it would change a table's schema."""


def year_filter(years: Collection[int | None]) -> Column:
    """Build a partition filter for the given years. None matches rows with a null year."""
    matches_year = col(YEAR).isin([year for year in years if year is not None])
    return (
        col(YEAR).isNull() | matches_year
        if None in years
        else col(YEAR).isNotNull() & matches_year
    )


def partition_filter(
    columns: Sequence[str], partitions: Collection[Partition]
) -> Column:
    """Build a filter for the given partitions that Spark can use for partition pruning."""
    values = [
        coalesce(col(name).cast("string"), lit(NULL_PARTITION)) for name in columns
    ]
    partition_path = format_string("/".join(f"{name}=%s" for name in columns), *values)
    return partition_path.isin(
        [_partition_folder(columns, partition) for partition in partitions]
    )


def collect_partitions(rows: DataFrame, columns: Sequence[str]) -> list[Partition]:
    """Collect the distinct partition values in ``rows``. Each maps to a folder, so the result should be small."""
    return [tuple(row) for row in rows.select(*columns).distinct().collect()]


class Warehouse:
    """A database whose tables are stored under one root folder.

    Each table has two slots, the folders ``blue`` and ``green``. A replacement is written to the inactive slot,
    then the catalog entry is swapped. A failed write therefore leaves the table unchanged, and a table can be
    replaced by a query that reads from it. Concurrent writes to the same table are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str = "salesmart",
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.location = make_folder(spark, location)
        self.database = database
        self.file_format = file_format
        self._open_database()
        self._last_writes = self._finished_writes("*")
        for name, (folder, _) in self._last_writes.items():
            if not self.has(name):
                self._register(name, folder)

    @classmethod
    def scratch(cls, spark: SparkSession, file_format: str = "parquet") -> "Warehouse":
        """Create an empty warehouse in scratch storage."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"salesmart_{uuid.uuid4().hex}",
            file_format,
        )

    def sql_name(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{quoted(self.database)}.{quoted(name)}"

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return self.spark.catalog.tableExists(self.sql_name(name))

    def table(self, name: str) -> DataFrame:
        """Return the current version of the table. Call again after a write to avoid stale reads."""
        return self.spark.table(self.sql_name(name))

    def reload(self, name: str) -> DataFrame:
        """Refresh and return a table that another session may have modified, replaced or created."""
        last_write = self._finished_writes(name).get(name)
        if last_write and (
            last_write != self._last_writes.get(name)
            or last_write[0] != self.folder(name)
        ):
            self._register(name, last_write[0])
            self._last_writes[name] = last_write
        elif self.partition_columns(name):
            self.spark.catalog.recoverPartitions(self.sql_name(name))
        self.spark.catalog.refreshTable(self.sql_name(name))
        return self.table(name)

    def folder(self, name: str) -> str:
        """Return the table's active data folder, or the folder its first write will use."""
        slot = self._live_side(name) if self.has(name) else BLUE_GREEN_SLOTS[0]
        return f"{self.location}/{name}/{slot}"

    def partition_columns(self, name: str) -> list[str]:
        """Return the table's partition columns."""
        return self._details(name).get("partition_columns", [])

    def stored_format(self, name: str) -> str:
        """Return the table's file format."""
        return self._details(name)["provider"]

    def written_by(self, name: str, run_id: str) -> bool:
        """Return whether the table was last replaced with this ``run_id``."""
        return self.has(name) and exists(
            self.spark, _run_marker_path(self.folder(name), run_id)
        )

    @contextmanager
    def cached(self, name: str) -> Iterator[None]:
        """Cache the table for the duration of the block."""
        self.spark.catalog.cacheTable(self.sql_name(name))
        try:
            yield
        finally:
            self.spark.catalog.uncacheTable(self.sql_name(name))

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        keep_schema: bool = False,
        run_id: str | None = None,
    ) -> DataFrame:
        """Create or replace a table, including its schema, and return it.

        ``partition_by`` lists integer columns, which move to the end of the schema. Rows are not repartitioned,
        so all tasks can write a large partition in parallel. With ``keep_schema``, a schema mismatch raises
        :class:`SchemaChangeError` before anything is written.
        """
        table_exists = self.has(name)
        if table_exists and keep_schema:
            self._require_stored_schema(name, rows)
        folder = (
            self._idle_folder(name)
            if table_exists
            else f"{self.location}/{name}/{BLUE_GREEN_SLOTS[0]}"
        )
        active_table = self.sql_name(name)
        output_table = self.sql_name(f"{name}__next" if table_exists else name)
        log.info("Writing %s to %s", name, folder)
        self._writer(rows, partition_by).saveAsTable(
            output_table, mode="overwrite", path=folder, partitionOverwriteMode="static"
        )
        if run_id is not None:
            make_folder(self.spark, _run_marker_path(folder, run_id))
        if table_exists:
            self.spark.sql(f"DROP TABLE {active_table}")
            self.spark.sql(f"ALTER TABLE {output_table} RENAME TO {active_table}")
        self._last_writes |= self._finished_writes(name)
        return self.table(name)

    def replace_partitions(
        self, name: str, rows: DataFrame, partitions: Collection[Partition]
    ) -> None:
        """Overwrite the given partitions with ``rows``. Every row must belong to one of those partitions.

        Other partitions are left untouched. ``rows`` may read from the table, because the old files are replaced
        only after all tasks have succeeded.
        """
        self._require_stored_schema(name, rows)
        folder = self.folder(name)
        columns = self.partition_columns(name)
        log.info("Rewriting %d partitions of %s", len(partitions), name)
        subfolders = [
            f"{folder}/{_partition_folder(columns, partition)}"
            for partition in partitions
        ]
        old_files = {
            subfolder: find_glob_match(self.spark, f"{subfolder}/part-*")
            for subfolder in subfolders
        }
        self._writer(rows, columns).save(
            folder, mode="overwrite", partitionOverwriteMode="dynamic"
        )
        # Dynamic partition overwrite skips partitions with no incoming rows, so truncate those explicitly.
        for subfolder, old_file in old_files.items():
            if old_file and exists(self.spark, old_file):
                self._writer(rows.drop(*columns).limit(0)).save(
                    subfolder, mode="overwrite"
                )
        self.spark.catalog.recoverPartitions(self.sql_name(name))

    def replace_years(
        self, name: str, rows: DataFrame, years: Collection[int | None]
    ) -> None:
        """Overwrite the given years of a year-partitioned table with the matching subset of ``rows``."""
        self.replace_partitions(
            name, rows.filter(year_filter(years)), [(year,) for year in years]
        )

    def append(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows without rewriting existing files. A missing table is created with ``partition_by``."""
        if not self.has(name):
            self.replace(name, rows, partition_by)
            return
        self._require_stored_schema(name, rows)
        rows.select(*map(quoted, self.table(name).columns)).write.insertInto(
            self.sql_name(name)
        )
        self.spark.catalog.refreshTable(self.sql_name(name))

    def compact(self, name: str, most_files: int = 32) -> None:
        """Compact partitions that have accumulated more than ``most_files`` small files from appends."""
        columns = self.partition_columns(name)
        files_df = (
            self.table(name)
            .select(*columns, "_metadata.file_name", "_metadata.file_size")
            .distinct()
        )
        needs_compaction = (count("*") > most_files) & (
            avg("file_size") < _SMALL_FILE_BYTES
        )
        partition_flags_df = files_df.groupBy(*columns).agg(
            needs_compaction.alias("is_cluttered")
        )
        if partitions_to_compact := collect_partitions(
            partition_flags_df.filter("is_cluttered"), columns
        ):
            rows = self.table(name).filter(
                partition_filter(columns, partitions_to_compact)
            )
            self.replace_partitions(
                name, rows.hint("rebalance", *columns), partitions_to_compact
            )

    def forget_previous(self, name: str) -> None:
        """Purge the previous version of the table by overwriting its inactive slot with an empty dataset."""
        self._writer(self.table(name).limit(0)).save(
            self._idle_folder(name), mode="overwrite", **_NO_SUCCESS_MARKER_OPTIONS
        )

    def _writer(
        self, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrameWriter:
        writer = rows.write.format(self.file_format)
        if self.file_format == "parquet" and not rows.sparkSession.conf.get(
            _PARQUET_CODEC, None
        ):
            writer = writer.option("compression", "zstd")
        return writer.partitionBy(*partition_by) if partition_by else writer

    def _details(self, name: str) -> dict:
        return json.loads(
            self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.sql_name(name)} AS JSON"
            ).first()[0]
        )

    def _live_side(self, name: str) -> str:
        return self._details(name)["location"].rsplit("/", 1)[-1]

    def _idle_folder(self, name: str) -> str:
        return f"{self.location}/{name}/{BLUE_GREEN_SLOTS[1] if self._live_side(name) == BLUE_GREEN_SLOTS[0] else BLUE_GREEN_SLOTS[0]}"

    def _require_stored_schema(self, name: str, rows: DataFrame) -> None:
        existing_dtypes = set(self.table(name).dtypes)
        new_dtypes = set(rows.dtypes)
        if existing_dtypes != new_dtypes:
            raise SchemaChangeError(
                f"The table {name} would gain {sorted(new_dtypes - existing_dtypes)} and lose {sorted(existing_dtypes - new_dtypes)}"
            )

    def _open_database(self) -> None:
        """Create the database if needed, in its own empty folder so that dropping it deletes no table data."""
        expected_location = f"{self.location}/_database"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION ?",
            [expected_location],
        )
        actual_location = unquote(
            self.spark.catalog.getDatabase(quoted(self.database)).locationUri
        )
        if actual_location != unquote(expected_location):
            raise ValueError(
                f"The database {self.database} is already at {actual_location}; choose another name"
            )

    def _finished_writes(self, pattern: str) -> dict[str, tuple[str, int]]:
        """Return the folder and timestamp of the latest successful write for each table matching a glob pattern."""
        markers = get_modification_times(
            self.spark,
            f"{self.location}/{pattern}/{{{','.join(BLUE_GREEN_SLOTS)}}}/_SUCCESS",
        )
        sorted_markers = sorted(markers.items(), key=lambda marker: marker[1])
        return {
            path.split("/")[-3]: (path.rsplit("/", 1)[0], mtime)
            for path, mtime in sorted_markers
        }

    def _register(self, name: str, folder: str) -> None:
        """Register existing files as a table. Spark's default catalog does not persist across sessions."""
        columns, leaf_folder = [], folder
        while partition_path := find_glob_match(self.spark, f"{leaf_folder}/*=*"):
            columns.append(partition_path.rsplit("/", 1)[-1].partition("=")[0])
            leaf_folder = partition_path
        if find_glob_match(self.spark, f"{leaf_folder}/part-*"):
            existing_df = self.spark.read.load(folder, self.file_format)
            schema = existing_df.withColumns(
                {column: col(column).cast("int") for column in columns}
            ).schema
        elif self.has(name):
            # An empty partitioned table has no data files to infer the schema from.
            schema, columns = self.table(name).schema, self.partition_columns(name)
        else:
            return
        storage_clause = f"USING {self.file_format} " + (
            f"PARTITIONED BY ({', '.join(columns)})" if columns else ""
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name(name)}")
        self.spark.sql(
            f"CREATE TABLE {self.sql_name(name)} ({schema.toDDL()}) {storage_clause} LOCATION ?",
            [folder],
        )
        if columns:
            self.spark.catalog.recoverPartitions(self.sql_name(name))


def _partition_folder(columns: Sequence[str], partition: Partition) -> str:
    return "/".join(
        f"{name}={NULL_PARTITION if value is None else value}"
        for name, value in zip(columns, partition)
    )


def _run_marker_path(folder: str, run_id: str) -> str:
    """Return the run marker path. It lives with the data to survive catalog loss; readers skip ``_``-prefixed names."""
    return f"{folder}/_run-{quote(run_id, safe='')}"
