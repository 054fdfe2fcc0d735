"""Helpers for column references and identifier quoting."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a ``Column`` for a column or column name, as Spark's built-in functions accept either."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote an identifier with backticks, so that dots and other special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"
