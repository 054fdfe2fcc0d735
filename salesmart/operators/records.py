"""Completeness filters, deduplication, top-N selection per key, and table unions."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, isnan, lit
from pyspark.sql.types import DoubleType, FloatType

from salesmart.functions.columns import ColumnOrName, quoted


def is_complete(df: DataFrame, required_cols: Sequence[str]) -> Column:
    """Return a predicate that is true when no required column is null or NaN. Empty strings count as present."""
    types = {field.name.lower(): field.dataType for field in df.schema}
    not_null_checks = [col(quoted(name)).isNotNull() for name in required_cols]
    float_cols = [
        name
        for name in required_cols
        if isinstance(types.get(name.lower()), (FloatType, DoubleType))
    ]
    return reduce(and_, not_null_checks + [~isnan(quoted(name)) for name in float_cols])


def drop_incomplete(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop rows that lack a required value. Unlike ``dropna``, the filter is pushed down to the file scan."""
    return df.filter(is_complete(df, required_cols))


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Column names in ``order_by`` sort ascending with nulls last. Spark applies the limit both before and after
    the shuffle, so each input partition shuffles at most ``n`` rows per key regardless of skew.
    """
    sort_exprs = [
        asc_nulls_last(quoted(column)) if isinstance(column, str) else column
        for column in order_by
    ]
    row_number = F.row_number().over(
        Window.partitionBy(*map(quoted, keys)).orderBy(*sort_exprs)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by`` (default: all sortable columns in schema order).

    The row that is kept does not depend on the order or partitioning of the input.
    """
    return top_n_per_key(df, keys, order_by or sortable_columns(df), 1, "_place").drop(
        "_place"
    )


def sortable_columns(df: DataFrame) -> list[str]:
    """Return the columns Spark can sort by: those with no map or variant type at any nesting level."""
    return [
        name
        for name, data_type in df.dtypes
        if not re.search(r"\bmap<|\bvariant\b(?!:)", data_type)
    ]


def union_with_source_label(
    tables: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Union tables by column name, prepending each row's table name as ``label_col``. Missing columns are null."""
    labelled = [
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labelled
    )
