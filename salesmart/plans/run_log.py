"""Persistent refresh audit log: each step's duration, outcome, and rows read, dropped, written and replaced."""

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from threading import Lock

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from salesmart.operators.records import is_complete
from salesmart.storage import Warehouse

REFRESH_LOG = "refresh_log"
SUCCEEDED, FAILED = "succeeded", "failed"
ROW_COUNT_COLUMNS = (
    "rows_read",
    "rows_incomplete",
    "rows_duplicate",
    "rows_written",
    "rows_replaced",
)

_LOG_ENTRY_SCHEMA = pa.schema(
    {
        "run_no": pa.int32(),
        "table_name": pa.string(),
        "started_at": pa.timestamp("us", "UTC"),
        "seconds": pa.float64(),
        "outcome": pa.string(),
        "error": pa.string(),
        **dict.fromkeys(ROW_COUNT_COLUMNS, pa.int64()),
    }
)


class RunLog:
    """Records the steps of one refresh in the ``refresh_log`` table. Runs are numbered from 1.

    Each entry is written when its step ends, so earlier entries survive a crash. Row counts come from the
    stored tables, so task retries cannot distort them.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse, self._writing = warehouse, Lock()
        last_run_no = (
            warehouse.table(REFRESH_LOG).agg(F.max("run_no")).first()[0]
            if warehouse.has(REFRESH_LOG)
            else 0
        )
        self.run_no = last_run_no + 1

    @contextmanager
    def step(
        self, target: str, source: str, required_columns: Sequence[str] = ()
    ) -> Iterator[None]:
        """Log the block that builds table ``target`` from ``source``. On failure, log the error instead of counts.

        If ``required_columns`` is given, rows missing any of them count as incomplete, and all other dropped
        rows count as duplicates.
        """
        entry = {
            "run_no": self.run_no,
            "table_name": target,
            "started_at": datetime.now(UTC),
            "outcome": FAILED,
        }
        start = time.monotonic()
        try:
            n_replaced = (
                self._warehouse.table(target).count()
                if self._warehouse.has(target)
                else 0
            )
            yield
            entry |= self._counts(target, source, required_columns) | {
                "rows_replaced": n_replaced,
                "outcome": SUCCEEDED,
            }
        except BaseException as error:
            entry["error"] = f"{type(error).__name__}: {error}"
            raise
        finally:
            entry["seconds"] = time.monotonic() - start
            entry_df = self._warehouse.spark.createDataFrame(
                pa.Table.from_pylist([entry], _LOG_ENTRY_SCHEMA)
            )
            with self._writing:
                self._warehouse.append(REFRESH_LOG, entry_df)

    def _counts(
        self, target: str, source: str, required_columns: Sequence[str]
    ) -> dict[str, int]:
        source_df = self._warehouse.table(source)
        n_written = self._warehouse.table(target).count()
        if required_columns:
            n_read, n_complete = source_df.agg(
                count("*"), count_if(is_complete(source_df, required_columns))
            ).first()
            return dict(
                zip(
                    ROW_COUNT_COLUMNS,
                    (n_read, n_read - n_complete, n_complete - n_written, n_written),
                )
            )
        return dict(
            zip(
                ROW_COUNT_COLUMNS,
                (n_written if source == target else source_df.count(), 0, 0, n_written),
            )
        )
