"""The tables of a text corpus, and what all operators on documents have in common."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import wraps
from typing import Concatenate, ParamSpec

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from salesmart.functions.columns import ColumnOrName, quoted
from salesmart.llm.words import BLOCK_BYTES
from salesmart.operators.records import drop_incomplete, first_per_key, sortable_columns
from salesmart.session import session_settings
from salesmart.storage.scratch import new_scratch_path, short_lived_scratch

Options = ParamSpec("Options")
Operator = Callable[Concatenate[DataFrame, Options], DataFrame]

_STASH_PREFIX = "_given_"
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A batch ends with the text that takes it over this, and should still make one block.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES * 7 // 8),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of ``documents``, ``labels``, ``benchmark``, ``pages``, ``conversations`` and ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """The documents that results can refer to by ``doc_id``.

    A row without an id is no document. Rows that share an id are one document: the row with the least text.
    """
    return deduplicate_by_key(docs, ["doc_id"], least="text")


def deduplicate_by_key(rows: DataFrame, keys: Sequence[str], least: str) -> DataFrame:
    """Of the rows with the same ``keys``, none of them null, that with the least value in ``least``, nulls last.

    Only the keys are read to find out whether any repeats, so the other columns aren't shuffled if none does.
    """
    named = drop_incomplete(rows, keys)
    if named.groupBy(*keys).count().filter(col("count") > 1).count() == 0:
        return named
    order = [given(name).asc_nulls_last() for name in [least, *sortable_columns(named)]]
    return restore_columns(first_per_key(stash_columns(named, *keys), keys, order), {})


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text`` of :func:`one_row_per_id`, so that no other column can get in the way."""
    return deduplicate_by_doc_id(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    )


def stash_columns(rows: DataFrame, *working: ColumnOrName) -> DataFrame:
    """The ``working`` columns, and all of ``rows``' own under names that can't clash with any of an operator's."""
    return rows.select(
        *working,
        *[col(quoted(name)).alias(_STASH_PREFIX + name) for name in rows.columns],
    )


def given(name: str) -> Column:
    """A column that was :func:`set_aside`."""
    return col(quoted(_STASH_PREFIX + name))


def restore_columns(rows: DataFrame, changes: Mapping[str, Column]) -> DataFrame:
    """Just the columns that were :func:`set_aside`, under their own names, with some replaced or added."""
    names = [
        name.removeprefix(_STASH_PREFIX)
        for name in rows.columns
        if name.startswith(_STASH_PREFIX)
    ]
    columns = [*[(name, given(name)) for name in names], *changes.items()]
    return rows.select(
        *{name.lower(): value.alias(name) for name, value in columns}.values()
    )


def low_footprint_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, jobs hand text to Python in small batches, and free their shuffle files as they end."""
    return session_settings(spark, _LOW_FOOTPRINT_CONF)


def stored_result(operator: Operator[Options]) -> Operator[Options]:
    """Make an operator of several steps run at once, and keep nothing but its result in the shared folder.

    Each step reads stored tables, so the shuffle files of earlier steps are never needed again, not even after an
    executor is lost. They are freed as each step ends, and the tables when the operator does.
    """

    @wraps(operator)
    def run(
        rows: DataFrame, *args: Options.args, **kwargs: Options.kwargs
    ) -> DataFrame:
        spark = rows.sparkSession
        path = new_scratch_path(spark, operator.__name__)
        with short_lived_scratch(spark), low_footprint_conf(spark):
            result = operator(rows, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run
