"""Stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, lit, shiftright, xxhash64

from salesmart.operators.ordered import SLICE_COLUMN, with_running_sums
from salesmart.session import get_shuffle_partitions


def sample_by_strata(
    df: DataFrame, strata: Sequence[str], id_col: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each stratum's ``n`` rows, adding a ``weight`` that sums to ``n``.

    Rows are selected in hash order of the unique ``id_col``, so the sample does not depend on input order or
    partitioning. The leading bits of the hash slice each stratum evenly across tasks.
    """
    slice_bits = get_shuffle_partitions(df.sparkSession).bit_length()
    id_hash = xxhash64(id_col, lit(seed))
    sliced = df.withColumns(
        {
            "lot": id_hash,
            SLICE_COLUMN: shiftright(id_hash, 64 - slice_bits),
            "rows": lit(1),
        }
    )
    ranked = with_running_sums(sliced, strata, ["lot", id_col], ["rows"])
    sample_size = ceil(col("overall_rows") / one_in)
    sampled = ranked.filter(col("running_rows") <= sample_size)
    return sampled.select(
        *df.columns, (col("overall_rows") / sample_size).alias("weight")
    )
