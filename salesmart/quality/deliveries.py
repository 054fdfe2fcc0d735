"""Pre-ingestion checks on source files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode_outer,
    length,
    lower,
    sha2,
)

from salesmart.operators.headers import clean_header
from salesmart.operators.lookup import skew_aware_join
from salesmart.operators.records import union_with_source_label
from salesmart.plans.landing import FEEDS, Feed
from salesmart.sources.archives import read_archive
from salesmart.sources.files import UNREADABLE_STATUSES, read_file_chunks
from salesmart.storage import Warehouse
from salesmart.storage.scratch import materialize

QUARANTINED_FILES = "quarantined_files"

Deliveries = Mapping[Feed, DataFrame]


def validate_files(warehouse: Warehouse, deliveries: Deliveries) -> DataFrame:
    """Return each file's status and record count, and copy unreadable files to ``quarantined_files`` in chunks."""
    file_statuses = materialize(
        _inspect_deliveries(deliveries).drop("headers", "kinds", "layout", "is_hidden")
    )
    unreadable_files = file_statuses.filter(col("status").isin(*UNREADABLE_STATUSES))
    warehouse.replace(
        QUARANTINED_FILES, read_file_chunks(unreadable_files.drop("n_records"))
    )
    return file_statuses.select("source_table", "file_name", "status", "n_records")


def count_header_variants(deliveries: Deliveries) -> DataFrame:
    """Return each header variant in the readable files with its normalized column name and file count."""
    raw_header = explode_outer(array_distinct("headers")).alias("raw_header")
    header_variants = (
        _inspect_deliveries(deliveries).select("source_table", raw_header).dropna()
    )
    return header_variants.groupBy("source_table", "raw_header").agg(
        clean_header("raw_header").alias("clean_header"),
        lower(clean_header("raw_header")).alias("lower_header"),
        count("*").alias("n_files"),
    )


def find_duplicate_files(deliveries: Deliveries) -> DataFrame:
    """Find byte-identical duplicate files within each feed, ignoring empty files.

    The file whose name sorts first is treated as the original and appears only in ``copy_of``. Files are
    compared by SHA-256 digest to avoid shuffling their content.
    """
    files = union_with_source_label(
        {feed.archive: files for feed, files in deliveries.items()}, "source_table"
    )
    fingerprint_columns = {
        "digest": sha2("content", 256),
        "n_bytes": length("content").cast("long"),
    }
    digests = materialize(
        files.withColumns(fingerprint_columns).drop("content")
    ).filter(col("n_bytes") > 0)
    dedup_keys = ["source_table", "digest"]
    originals = digests.groupBy(dedup_keys).agg(
        F.min("file_name").alias("copy_of"), count("*").alias("n_files")
    )
    return (
        skew_aware_join(digests, originals.filter(col("n_files") > 1), dedup_keys)
        .filter(col("file_name") != col("copy_of"))
        .select("source_table", "file_name", "copy_of", "n_bytes")
    )


def check_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all source files and quarantine those that are empty, malformed or missing the customer sheet."""
    return validate_files(
        Warehouse.scratch(spark), _read_archived_deliveries(spark, data_dir)
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each header variant in the source files with its normalized column name, to show schema drift."""
    return count_header_variants(_read_archived_deliveries(spark, data_dir))


def duplicate_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were redelivered under another name, whose records would be ingested twice."""
    return find_duplicate_files(_read_archived_deliveries(spark, data_dir))


def _read_archived_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    return {feed: read_archive(spark, data_dir, feed.archive) for feed in FEEDS}


def _inspect_deliveries(deliveries: Deliveries) -> DataFrame:
    results_by_archive = {
        feed.archive: feed.file_format.examine(files)
        for feed, files in deliveries.items()
    }
    return union_with_source_label(results_by_archive, "source_table")
