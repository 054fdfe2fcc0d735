"""Column-level profiling of the raw tables: completeness, and conflicts between rows with the same id."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    struct,
    when,
)

from salesmart.functions.columns import quoted
from salesmart.operators.lookup import skew_aware_join
from salesmart.operators.records import union_with_source_label
from salesmart.sources import read_table


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus the empty count and maximum length for strings."""
    unpivoted, value_columns = _cells(df, df.columns)
    counts = unpivoted.groupBy("column_name", *value_columns).agg(count("*").alias("n"))
    # Add a zero-count row per column so that an empty table's columns still appear in the result.
    placeholders = df.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(df.columns)), lit(0)
    )
    counts = counts.unionByName(
        placeholders.toDF("column_name", "n"), allowMissingColumns=True
    )

    is_null = reduce(
        lambda a, b: a & b,
        [col(value_column).isNull() for value_column in value_columns],
    )
    is_string = col("column_name").isin(
        [name for name, data_type in df.dtypes if data_type == "string"]
    )
    string_value = col(value_columns[0])
    return counts.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(when(is_null, col("n")).otherwise(0)).alias("n_null"),
        count_if(~is_null).alias("n_distinct"),
        when(is_string, F.sum(when(string_value == "", col("n")).otherwise(0))).alias(
            "n_empty"
        ),
        F.max(length(string_value)).alias("max_length"),
    )


def find_conflicting_values(df: DataFrame, key: str) -> DataFrame:
    """Return the value and row counts for each key and column with multiple distinct values, including null."""
    # Most keys are unique. Filter them out first to avoid unpivoting their rows.
    duplicate_keys = (
        df.groupBy(key).agg(count("*").alias("n_rows")).filter(col("n_rows") > 1)
    )
    duplicate_rows = skew_aware_join(df, duplicate_keys, key)
    unpivoted, _ = _cells(duplicate_rows, df.drop(key).columns, key, "n_rows")
    distinct_counts = (
        unpivoted.distinct()
        .groupBy(key, "column_name", "n_rows")
        .agg(count("*").alias("n_values"))
    )
    conflicts = distinct_counts.filter(col("n_values") > 1)
    return conflicts.select(
        col(key).alias("record_key"), "column_name", "n_values", "n_rows"
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw orders, customers and products, reading each table once."""
    table_names = ("raw_orders", "raw_customers", "raw_products")
    return union_with_source_label(
        {
            name: profile_columns(read_table(spark, data_dir, name))
            for name in table_names
        },
        "source_table",
    )


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer and product ids with conflicting duplicates, where it matters which row deduplication keeps."""
    table_keys = {"raw_customers": "customer_id", "raw_products": "product_id"}
    conflicts = {
        name: find_conflicting_values(read_table(spark, data_dir, name), key)
        for name, key in table_keys.items()
    }
    return union_with_source_label(conflicts, "source_table")


def _cells(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> tuple[DataFrame, list[str]]:
    """Unpivot to one row per input row and column, returning the result and the names of its value columns.

    Each data type gets its own value column, string first, so values can be compared without casting.
    """
    dtypes = dict(df.dtypes)
    value_columns = {
        data_type: f"value_{i}"
        for i, data_type in enumerate(
            dict.fromkeys(["string", *map(dtypes.get, columns)])
        )
    }
    structs = [
        struct(
            lit(name).alias("column_name"),
            *[
                (
                    col(quoted(name))
                    if data_type == dtypes[name]
                    else lit(None).cast(data_type)
                ).alias(value_column)
                for data_type, value_column in value_columns.items()
            ],
        )
        for name in columns
    ]
    return df.select(*id_columns, inline(array(*structs))), list(value_columns.values())
