"""Test multi-index hashing against brute-force nearest neighbor search."""

import random

import pytest

from salesmart.llm.hamming import nearest_codes, binary_quantize
from salesmart.llm.jobs import nearest_embeddings
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import assert_job_matches_sql, with_conflicting_columns

CODE_SCHEMA = "id bigint, code binary"


def brute_force_knn(rows, queries, k):
    def to_int_codes(code_rows):
        valid_rows = sorted((row for row in code_rows if None not in row), reverse=True)
        return {
            row_id: int.from_bytes(code.ljust(8, b"\0")) for row_id, code in valid_rows
        }

    for query_id, query_code in to_int_codes(queries).items():
        neighbors = sorted(
            ((query_code ^ code).bit_count(), row_id)
            for row_id, code in to_int_codes(rows).items()
            if row_id != query_id
        )
        yield from (
            (query_id, rank, row_id, distance)
            for rank, (distance, row_id) in enumerate(neighbors[:k], 1)
        )


@pytest.mark.usefixtures("without_broadcasts")
def test_handles_ties_duplicates_and_edge_cases_across_shards(spark):
    rng = random.Random(2)
    rows = [(n, rng.randbytes(5) if n % 3 else b"crowd") for n in range(900)]
    rows += [
        (900, None),
        (None, b"crowd"),
        (901, b"cr"),
        (902, b""),
        (903, b"twice"),
        (903, b"again"),
    ]
    queries = rows[::10] + rows[-6:] + [(5000, b"other")]
    result = nearest_codes(
        *(
            with_conflicting_columns(make_df(spark, CODE_SCHEMA, code_rows))
            for code_rows in (rows, queries)
        ),
        k=4,
        shard_rows=250
    )
    assert_same_rows(result.collect(), brute_force_knn(rows, queries, 4))


@pytest.mark.parametrize("rows", [[], [(1, b"a"), (2, b"c"), (3, b"a")]])
def test_returns_all_neighbors_when_fewer_than_k(spark, rows):
    result = nearest_codes(
        make_df(spark, CODE_SCHEMA, rows), make_df(spark, CODE_SCHEMA, [(1, b"a")])
    )
    assert_same_rows(result.collect(), brute_force_knn(rows, [(1, b"a")], 10))


def test_binary_quantize_encodes_vector_signs(spark):
    vectors = [
        [1.0, -1.0, 0.0, None, float("nan"), float("inf"), 2.0, 3.0, 4.0],
        [0.5],
        [],
        None,
    ]
    df = spark.createDataFrame([(vector,) for vector in vectors], "vector array<float>")
    assert [row[0] for row in df.select(binary_quantize("vector")).collect()] == [
        b"\x87\x80",
        b"\x80",
        None,
        None,
    ]


def test_job_matches_reference_sql(spark, medium_shop):
    assert_job_matches_sql(nearest_embeddings, spark, medium_shop)
