"""Scratch storage in the cluster's shared folder, for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set

from salesmart.session import get_shuffle_partitions
from salesmart.storage.folders import make_temporary_folder, temporary_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folder = cache(make_temporary_folder)
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors.

    The path is cleaned up when the application or the enclosing :func:`short_lived_scratch` block exits.
    """
    parent = _block_folder.get() or _application_folder(spark, get_shared_folder(spark))
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data this thread wrote in the block. Required for long-running applications."""
    with temporary_folder(
        spark, get_shared_folder(spark)
    ) as folder, _use_scratch_folder(folder):
        yield


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may go without it."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and return a DataFrame that reads them back.

    Like a checkpoint, this truncates the lineage. It also enables column pruning and gives Spark
    accurate size statistics for choosing a join strategy.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Call :func:`materialize` and also return the given aggregates over the result, keyed by name."""
    materialized_df = materialize(rows)
    return materialized_df, dict(
        zip(aggregates, materialized_df.agg(*aggregates.values()).collect()[0])
    )


def materialize_with_distinct_values(
    rows: DataFrame, **columns: Column
) -> tuple[DataFrame, dict[str, set]]:
    """Call :func:`materialize` and also return the distinct non-null values of low-cardinality columns, keyed by name.

    The values are observed during the write, so no extra scan is needed.
    """
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation,
            *[collect_set(column).alias(name) for name, column in columns.items()],
        )
    )
    return materialized_df, {
        name: set(values) for name, values in observation.get.items()
    }


def write_bucketed(
    rows: DataFrame, keys: Sequence[str], path: str, num_buckets: int | None = None
) -> DataFrame:
    """Write ``rows`` to a new ``path``, bucketed by ``keys`` so that joins on those keys don't reshuffle them."""
    spark = rows.sparkSession
    table_name = f"salesmart_{uuid.uuid4().hex}"
    num_buckets = num_buckets or get_shuffle_partitions(spark)
    rows.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys).saveAsTable(
        table_name, "parquet", path=path
    )
    bucketed_df = spark.table(table_name)
    # Bucketed writes require a catalog table. The files and the DataFrame remain valid after it is dropped.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def iterate_until_done(
    step: Callable[[DataFrame], tuple[DataFrame, bool]], state: DataFrame
) -> DataFrame:
    """Apply ``step`` repeatedly until it reports completion, then materialize and return the final state.

    ``step`` returns the next state and a done flag, and materializes every state except, optionally, the last.
    An iteration's scratch data is deleted when the next one finishes, so at most two iterations are stored at once.
    """
    spark = state.sparkSession
    with ExitStack() as previous_scratch, ExitStack() as current_scratch:
        while True:
            with _use_scratch_folder(
                current_scratch.enter_context(
                    temporary_folder(spark, get_shared_folder(spark))
                )
            ):
                state, is_done = step(state)
            if is_done:
                return materialize(state)
            previous_scratch.close()
            previous_scratch.push(current_scratch.pop_all())


@contextmanager
def _use_scratch_folder(folder: str) -> Iterator[None]:
    token = _block_folder.set(folder)
    try:
        yield
    finally:
        _block_folder.reset(token)
