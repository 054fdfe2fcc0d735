"""Data sources: raw Parquet tables and incoming JSON, CSV and workbook files."""

import sys

from pyspark import cloudpickle

from salesmart.sources.readers import read_csv, read_json, read_workbooks
from salesmart.sources.tables import read_table, stream_table

__all__ = ["read_csv", "read_json", "read_table", "read_workbooks", "stream_table"]

# Pickle this package by value so its code ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
