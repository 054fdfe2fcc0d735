"""Quarantine the raw rows that the refresh drops."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from salesmart.operators.lookup import lookup_join
from salesmart.operators.records import drop_incomplete, first_per_key, is_complete
from salesmart.plans.dimensions import (
    REQUIRED_CUSTOMER_COLUMNS,
    REQUIRED_PRODUCT_COLUMNS,
)
from salesmart.session import run_concurrently
from salesmart.sources import read_table
from salesmart.storage import Warehouse


def find_rejected_rows(
    df: DataFrame,
    key: str,
    required_columns: Sequence[str],
    compare_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return every row of a Parquet table except the first complete row per key, with all columns and a ``reason``.

    The reason is ``missing_key``, ``missing_value``, ``repeat`` (a duplicate of the retained row) or ``superseded``.
    ``compare_columns`` is used to order rows and identify duplicates, and defaults to all columns.
    """
    compare_columns = compare_columns or df.columns
    # Only the source file and row index distinguish the retained row from its exact duplicates.
    row_location = struct(
        xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index"
    )
    rows = df.withColumn("_origin", row_location)
    deduplicated = first_per_key(
        drop_incomplete(rows, required_columns), [key], [*compare_columns, "_origin"]
    )
    deduplicated = deduplicated.select(
        key,
        struct(*compare_columns).alias("_kept"),
        col("_origin").alias("_kept_origin"),
    )
    reason = (
        when(col(key).isNull(), "missing_key")
        .when(~is_complete(df, required_columns), "missing_value")
        .when(struct(*compare_columns) == col("_kept"), "repeat")
        .otherwise("superseded")
    )
    rejected = lookup_join(rows, deduplicated, key).filter(
        ~col("_origin").eqNullSafe(col("_kept_origin"))
    )
    return rejected.select(*df.columns, reason.alias("reason"))


def dropped_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected rows to ``quarantined_<raw table>`` tables and return each row's key and rejection reason."""
    warehouse = Warehouse.scratch(spark)

    def quarantine_rows(
        table_name: str,
        key: str,
        required_columns: Sequence[str],
        compare_columns: Sequence[str] | None = None,
    ) -> DataFrame:
        rejected = find_rejected_rows(
            read_table(spark, data_dir, table_name),
            key,
            required_columns,
            compare_columns,
        )
        quarantined = warehouse.replace(f"quarantined_{table_name}", rejected)
        row_id = col("row_id") if "row_id" in quarantined.columns else lit(None)
        return quarantined.select(lit(table_name), key, row_id, "reason").toDF(
            "source_table", "record_key", "row_id", "reason"
        )

    reports = run_concurrently(
        spark,
        lambda: quarantine_rows(
            "raw_orders", "order_id", ["order_id"], compare_columns=["row_id"]
        ),
        lambda: quarantine_rows(
            "raw_customers", "customer_id", REQUIRED_CUSTOMER_COLUMNS
        ),
        lambda: quarantine_rows("raw_products", "product_id", REQUIRED_PRODUCT_COLUMNS),
    )
    return reduce(DataFrame.unionByName, reports)
