"""Stream-stream join of order lines and corrections.

Either side can arrive arbitrarily late, so state can never be evicted. Spark's built-in stream-stream join would
keep every line in the executors' state stores, with all lines of a very large order in a single store. Both
streams are written to a journal instead. The journal and the matches are partitioned by week, and each
micro-batch reads only the weeks that its rows can match.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    lit,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators.lookup import skew_aware_join
from salesmart.operators.records import drop_incomplete
from salesmart.operators.sizing import repartition_if_small
from salesmart.plans.shop import Shop
from salesmart.storage import Warehouse
from salesmart.storage.scratch import materialize_with_metrics
from salesmart.streaming.journal import Journal
from salesmart.streaming.replay import replay
from salesmart.streaming.sinks import Trigger, append_batch, start_foreach_batch

QUICK_CORRECTIONS = "quick_corrections"

_MATCH_KEYS = ["row_id", "change_id"]
_MICROS_PER_SECOND = timedelta(seconds=1) // timedelta(microseconds=1)
_MICROS_PER_WEEK = timedelta(weeks=1) // timedelta(microseconds=1)


def match_quick_corrections(
    lines: DataFrame,
    corrections: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Join lines to their order's corrections made within a week, appending each pair once to ``quick_corrections``."""
    is_cancelled = coalesce("is_cancelled", lit(False)).alias("cancelled")
    events_df = lines.select(
        "order_id", "row_id", unix_micros("entered_at").alias("at")
    ).unionByName(
        corrections.select(
            "order_id", "change_id", is_cancelled, unix_micros("changed_at").alias("at")
        ),
        allowMissingColumns=True,
    )
    journal = Journal(warehouse, QUICK_CORRECTIONS, "week")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        week = floor(col("at") / _MICROS_PER_WEEK).cast("int")
        new_df, metrics = materialize_with_metrics(
            batch_df.distinct().withColumn("week", week), weeks=collect_set("week")
        )
        candidate_weeks = {
            week + offset for week in metrics["weeks"] for offset in (-1, 0, 1)
        }
        history_df = journal.before(batch_id, candidate_weeks, new_df)
        matches_df = _join_lines_to_corrections(
            new_df, new_df.unionByName(history_df)
        ).unionByName(_join_lines_to_corrections(history_df, new_df))
        _write_new_matches(warehouse, matches_df.distinct(), batch_id)
        journal.record(new_df, batch_id)

    return start_foreach_batch(
        drop_incomplete(events_df, ["order_id"]),
        process_batch,
        warehouse,
        QUICK_CORRECTIONS,
        trigger,
    )


def stream_quick_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay order lines and corrections as two streams and return the lines corrected or cancelled within a week."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        lambda lines, corrections: match_quick_corrections(
            lines, corrections, warehouse
        ),
        shop.raw_orders.select("row_id", "order_id", "entered_at"),
        shop.raw("order_corrections").select(
            "change_id", "order_id", "changed_at", "is_cancelled"
        ),
    )
    return warehouse.reload(QUICK_CORRECTIONS).drop("week")


def _join_lines_to_corrections(
    left_events_df: DataFrame, right_events_df: DataFrame
) -> DataFrame:
    """Join the order lines in ``left_events_df`` to the corrections in ``right_events_df``.

    The join key includes the calendar week, so each correction is compared with only two weeks of its order's lines.
    """
    # Even a few lines of one order can fan out to many matches, so they must be spread across tasks.
    lines = drop_incomplete(left_events_df, ["row_id"]).select(
        "order_id", "row_id", "at", "week"
    )
    corrections = (
        drop_incomplete(right_events_df, ["change_id"])
        .distinct()
        .withColumn("week", explode(array(col("week") - 1, "week")))
        .select(
            "order_id", "change_id", "cancelled", col("at").alias("changed_at"), "week"
        )
    )
    delay_micros = col("changed_at") - col("at")
    matches_df = skew_aware_join(
        repartition_if_small(lines), corrections, ["order_id", "week"], lines
    ).filter(delay_micros.between(0, _MICROS_PER_WEEK))
    return matches_df.select(
        *_MATCH_KEYS,
        "order_id",
        "cancelled",
        floor(delay_micros / _MICROS_PER_SECOND).alias("seconds_after"),
        "week"
    )


def _write_new_matches(
    warehouse: Warehouse, matches_df: DataFrame, batch_id: int
) -> None:
    """Append only matches not yet stored, since duplicate input rows and batch retries reproduce earlier ones."""
    if warehouse.has(QUICK_CORRECTIONS):
        matches_df, metrics = materialize_with_metrics(
            matches_df, weeks=collect_set("week")
        )
        existing_df = warehouse.table(QUICK_CORRECTIONS).filter(
            col("week").isin(metrics["weeks"])
        )
        matches_df = matches_df.join(
            existing_df.join(matches_df, _MATCH_KEYS, "left_semi"),
            _MATCH_KEYS,
            "left_anti",
        )
    append_batch(warehouse, QUICK_CORRECTIONS, matches_df, "week", batch_id)
