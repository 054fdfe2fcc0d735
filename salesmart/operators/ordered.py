"""Running sums, previous and next non-null values, and exact quantiles over groups of any size.

A window function sends a whole group to one task. To avoid that, rows are range-partitioned into slices.
Windows run within each slice, and values needed from other slices come from a summary with one row per
group and slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    first,
    floor,
    last,
    lit,
    log1p,
    pmod,
    signum,
    spark_partition_id,
    struct,
    when,
)

from salesmart.functions.columns import ColumnOrName
from salesmart.session import get_shuffle_partitions
from salesmart.storage.scratch import materialize

SLICE_COLUMN = "_slice"


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition the rows into evenly sized slices and add the slice ID as ``SLICE_COLUMN``.

    There is at most one slice per shuffle partition. Range boundaries are sampled, so the result is materialized
    to keep them consistent across reads.
    """
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
    )


def with_running_sums(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    amount_cols: Sequence[str],
) -> DataFrame:
    """For each amount column ``x``, add the inclusive running sum ``running_x`` and the group total ``overall_x``.

    Amounts must not be null. ``SLICE_COLUMN`` may hold any value that is non-decreasing in sort order within a group.
    """
    group_window = Window.partitionBy(*keys)
    subtotals = sliced.groupBy(*keys, SLICE_COLUMN).agg(
        *[F.sum(name).alias(name) for name in amount_cols]
    )
    # Prepend an offset row to each slice of a group to carry in the sums from the other slices.
    offsets = subtotals.select(
        *keys,
        SLICE_COLUMN,
        lit(True).alias("_opens"),
        *[
            (F.sum(name).over(group_window.orderBy(SLICE_COLUMN)) - col(name)).alias(
                f"running_{name}"
            )
            for name in amount_cols
        ],
        *[
            F.sum(name).over(group_window).alias(f"overall_{name}")
            for name in amount_cols
        ],
    )
    # Send a group's numbered slices to consecutive partitions. With hashing, slices of a large group would collide.
    n_partitions = get_shuffle_partitions(sliced.sparkSession)
    slice_id = coalesce(col(SLICE_COLUMN).try_cast("long"), F.hash(SLICE_COLUMN))
    partition_id = pmod(F.hash(lit(0), *keys) + slice_id, lit(n_partitions)).cast("int")
    slice_window = Window.partitionBy("_task", *keys, SLICE_COLUMN).orderBy(
        desc_nulls_last("_opens"), *order_by
    )
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    running_sums = {
        f"running_{name}": F.sum(coalesce(name, f"running_{name}")).over(running_window)
        for name in amount_cols
    }
    group_totals = {
        f"overall_{name}": first(f"overall_{name}").over(running_window)
        for name in amount_cols
    }
    return (
        sliced.unionByName(offsets, allowMissingColumns=True)
        .withColumn("_task", partition_id)
        .repartitionById(n_partitions, "_task")
        .withColumns(running_sums | group_totals)
        .filter(col("_opens").isNull())
        .drop("_opens", "_task")
    )


def with_previous_non_null(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the group's previous non-null ``value_col`` as ``output_col`` to rows from :func:`assign_range_slices`."""
    return _with_nearest_non_null(
        sliced, keys, order_by, value_col, output_col, backwards=True
    )


def with_next_non_null(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the group's next non-null ``value_col`` as ``output_col`` to rows from :func:`assign_range_slices`."""
    return _with_nearest_non_null(
        sliced, keys, order_by, value_col, output_col, backwards=False
    )


def cumulative_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct value, with its count ``n``, ``running_n`` and ``overall_n``.

    Values must be non-null integers or monetary amounts. They are sliced into logarithmic bins one percent
    wide, so each slice has few distinct values and no sampling or materialization is needed.
    """
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("n"))
    sliced = counts.withColumn(
        SLICE_COLUMN, floor(signum(value_col) * log1p(F.abs(value_col)) * 100)
    )
    return with_running_sums(sliced, keys, [value_col], ["n"]).drop(SLICE_COLUMN)


def percentiles(value_col: str, percents: Mapping[str, int]) -> list[Column]:
    """Build named aggregates over :func:`cumulative_counts` for the value at rank ``ceil(n * percent / 100)``."""
    return [
        F.min(
            when(col("running_n") * 100 >= col("overall_n") * percent, col(value_col))
        ).alias(name)
        for name, percent in percents.items()
    ]


def _with_nearest_non_null(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    backwards: bool,
) -> DataFrame:
    """Add the nearest non-null value. Only one group can span a slice boundary, so one value per slice carries over."""
    sort_order, boundary_agg = (asc, F.max) if backwards else (desc, F.min)

    def get_nearest_non_null(
        column: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(sort_order, order_cols)
        )
        return last(column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    group_key = struct(*keys)
    boundary = col("_edge")
    record = struct(
        group_key.alias("group"),
        struct(*order_by).alias("position"),
        col(value_col).alias("value"),
    )
    boundaries = sliced.groupBy(SLICE_COLUMN).agg(
        boundary_agg(when(col(value_col).isNotNull(), record)).alias("_edge")
    )
    carryover = broadcast(
        boundaries.select(
            SLICE_COLUMN,
            get_nearest_non_null("_edge", [], [SLICE_COLUMN]).alias("_edge"),
        )
    )
    return (
        sliced.repartitionById(
            get_shuffle_partitions(sliced.sparkSession), SLICE_COLUMN
        )
        .withColumn(
            output_col, get_nearest_non_null(value_col, [*keys, SLICE_COLUMN], order_by)
        )
        .join(carryover, SLICE_COLUMN)
        .withColumn(
            output_col,
            coalesce(
                output_col, when(boundary["group"] == group_key, boundary["value"])
            ),
        )
        .drop("_edge")
    )
