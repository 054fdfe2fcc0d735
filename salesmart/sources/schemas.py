"""Column name normalization, schema inference and casting for input files.

CSV files and workbooks produce one ``record`` array of strings per row, in the order of the file's ``headers``.
Columns are matched to the normalized headers case-insensitively. Missing columns and values that can't be cast to
the column's type become null.
"""

from collections.abc import Collection
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    get,
    length,
    lit,
    lower,
    size,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from salesmart.functions import finite
from salesmart.operators.headers import clean_header
from salesmart.sources.files import Paths

Schema = StructType | str | None

# Value kinds used for schema inference. LONG_WHOLE is an integer that may lose precision as a double.
TEXT, BOOLEAN, WHOLE, LONG_WHOLE, FRACTION, DATE, TIME = (
    "text boolean whole long_whole fraction date time".split()
)

# Maps the kinds found in a column to a type that fits all its values. Any other combination falls back to string.
_TYPE_BY_KINDS = (
    ({WHOLE, LONG_WHOLE}, LongType()),
    ({WHOLE, FRACTION}, DoubleType()),
    ({BOOLEAN}, BooleanType()),
    ({DATE}, DateType()),
    ({DATE, TIME}, TimestampNTZType()),
)
_DECIMAL_PATTERN = r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


class FileFormat(Protocol):
    """An input file format and its read options."""

    def examine(self, files: DataFrame) -> DataFrame:
        """Return each file's status, record count and headers."""

    def read(
        self,
        spark: SparkSession,
        paths: Paths,
        schema: Schema = None,
        texts: Collection[str] = (),
    ) -> DataFrame:
        """Read the records of all readable files, using a schema with normalized column names.

        If no schema is given, every header in a readable file becomes a column of the narrowest lossless type.
        Columns whose lowercase names are in ``texts`` are always inferred as strings.
        """


def as_struct(schema: StructType | str) -> StructType:
    """Return the schema as a StructType, parsing it if it is a DDL string."""
    return DataType.fromDDL(schema) if isinstance(schema, str) else schema


def resolve_data_type(kinds: Collection[str]) -> DataType:
    """Return the Spark type that fits all the given value kinds, defaulting to string."""
    return next(
        (
            dtype
            for allowed, dtype in _TYPE_BY_KINDS
            if kinds and allowed.issuperset(kinds)
        ),
        StringType(),
    )


def infer_integer_kind(number: int) -> str:
    """Classify an integer by magnitude, returning ``TEXT`` if it overflows 64 bits."""
    return (
        WHOLE
        if abs(number) < 10**15
        else LONG_WHOLE if -(2**63) <= number < 2**63 else TEXT
    )


def infer_string_kind(text: Column) -> Column:
    """Infer the kind of a string. It stays ``TEXT`` if a numeric cast would lose digits, such as a leading zero."""
    is_timestamp = text.try_cast("timestamp_ntz").isNotNull()
    fits_double = (length(text) <= 16) | (
        text.try_cast("double").cast("string") == text
    )
    return (
        when(text.isin("true", "false"), BOOLEAN)
        .when(~text.substr(1, 1).between("-", "9"), TEXT)
        .when(text.rlike(r"^(0|-?[1-9]\d{0,14})\z"), WHOLE)
        .when(
            text.rlike(r"^-?(0|[1-9]\d*+)\.\d++([eE][+-]?\d{1,2})?\z") & fits_double,
            FRACTION,
        )
        .when(
            text.rlike(r"^-?[1-9]\d++\z") & text.try_cast("bigint").isNotNull(),
            LONG_WHOLE,
        )
        .when(text.rlike(r"^\d{4}-\d\d-\d\d\z") & is_timestamp, DATE)
        .when(text.rlike(r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z") & is_timestamp, TIME)
        .when(text.isNotNull(), TEXT)
    )


def infer_schema(cells: DataFrame, texts: Collection[str]) -> StructType:
    """Infer one column per ``name`` by aggregating ``position`` and ``kind`` over any number of cells."""
    columns = (
        cells.select("name", "position", "kind")
        .dropna(subset="name")
        .groupBy(lower("name"))
        .agg(
            F.min("name").alias("name"),
            avg("position").alias("position"),
            collect_set("kind").alias("kinds"),
        )
        .collect()
    )
    return StructType(
        [
            StructField(
                column.name,
                resolve_data_type(
                    [TEXT] if column.name.lower() in texts else column.kinds
                ),
            )
            for column in sorted(
                columns, key=lambda column: (column.position, column.name)
            )
        ]
    )


def normalize_headers(files: DataFrame) -> DataFrame:
    """Replace ``headers`` with normalized ``names``. A header that is empty after cleaning becomes ``_c<position>``."""

    def normalize_header(header: Column, position: Column) -> Column:
        name = clean_header(header)
        return when(name == "", concat(lit("_c"), position)).otherwise(name)

    return files.withColumn("names", transform("headers", normalize_header)).drop(
        "headers"
    )


def with_column_positions(files: DataFrame, schema: StructType) -> DataFrame:
    """Add the ``positions`` of the schema's columns to the output of :func:`normalize_headers`.

    Also add ``twins``, which holds all of a file's lowercase names if it has duplicates and is null otherwise.
    """
    # Exploding a single-element array makes Spark evaluate the names once instead of once per column.
    lowercased = files.withColumn(
        "names", explode_outer(array(transform("names", lower)))
    )
    names = col("names")
    schema_names = lit([name.lower() for name in schema.names]).cast("array<string>")
    positions = transform(
        schema_names, lambda name: array_position(names, name).cast("int") - 1
    )
    names_with_duplicates = when(size(array_distinct(names)) < size(names), names)
    return lowercased.withColumns(
        {"positions": positions, "twins": names_with_duplicates}
    ).drop("names")


def select_columns_by_header(records: DataFrame, schema: StructType) -> DataFrame:
    """Extract the schema's columns from each ``record``, using the output of :func:`with_column_positions`.

    Duplicate headers resolve to the first non-null value.
    """

    def first_non_null(name: Column) -> Column:
        return get(
            F.filter(
                "record",
                lambda value, index: value.isNotNull() & (get("twins", index) == name),
            ),
            0,
        )

    coalesced = records.withColumn(
        "record", coalesce(transform("twins", first_non_null), "record")
    )
    raw_values = coalesced.selectExpr(
        *[f"get(record, positions[{i}]) AS _{i}" for i in range(len(schema))]
    )
    return select_columns_by_position(raw_values, schema)


def select_columns_by_position(texts: DataFrame, schema: StructType) -> DataFrame:
    """Cast and rename the string columns ``_0``, ``_1``, ... to match ``schema``."""
    return texts.select(
        *[
            _try_cast_string(col(f"_{i}"), field.dataType).alias(field.name)
            for i, field in enumerate(schema)
        ]
    )


def _try_cast_string(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, FractionalType):
        # A plain cast would accept "NaN" and "12f" as numbers, and overflow "1e999" to infinity.
        return when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast(data_type)))
    return text.try_cast(data_type)
