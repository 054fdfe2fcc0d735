"""Normalization of source file headers into column names."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_replace, translate

from salesmart.functions.columns import ColumnOrName

# Separators in a header are replaced with underscores; brackets are removed.
SEPARATORS = " -"
BRACKETS = "()"

_UNDERSCORES = "_" * len(SEPARATORS)


def header_to_name(header: str) -> str:
    """The column name for a header: ``' Sub-Category (new) '`` gives ``'Sub_Category_new'``."""
    return header.strip().translate(str.maketrans(SEPARATORS, _UNDERSCORES, BRACKETS))


def clean_header(header: ColumnOrName) -> Column:
    """Apply the :func:`header_to_name` rules to headers stored as column values."""
    stripped = regexp_replace(header, r"(?U)^\s+|\s+\z", "")
    return translate(stripped, SEPARATORS + BRACKETS, _UNDERSCORES)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`header_to_name`, preserving case."""
    return _rename_columns(df, header_to_name)


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase every column name. Values are unchanged."""
    return _rename_columns(df, str.lower)


def _rename_columns(df: DataFrame, rename: Callable[[str], str]) -> DataFrame:
    """Rename all columns, raising ``ValueError`` if two new names collide case-insensitively."""
    original_names: dict[str, str] = {}
    for name in df.columns:
        key = rename(name).lower()
        if key in original_names:
            raise ValueError(
                f"Columns {original_names[key]!r} and {name!r} would both be named {rename(name)!r}"
            )
        original_names[key] = name
    return df.toDF(*map(rename, df.columns))
