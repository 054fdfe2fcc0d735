"""Tests for sharding with rendezvous hashing."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from salesmart.llm.jobs import document_shards
from salesmart.llm.sharding import assign_shards, rendezvous_shard, write_shards
from salesmart.session import session_settings
from salesmart.storage.scratch import materialize
from tests.building import make_arrow_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import DOC_SCHEMA, make_documents_df, make_edge_case_rows


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_follow_weights_and_resharding_minimizes_key_movement(spark):
    weight_configs = [[1, 2, 5], [1, 2, 5, 2], [1, 0, 5]]
    assignments = (
        spark.range(20_000)
        .select(*[rendezvous_shard("id", weights) for weights in weight_configs])
        .collect()
    )
    for i, weights in enumerate(weight_configs):
        counts = Counter(row[i] for row in assignments)
        fractions = [counts[shard] / len(assignments) for shard in range(len(weights))]
        assert fractions == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.015
        )
    assert all(
        after_add in (shard, 3) and (after_remove == shard or shard == 1)
        for shard, after_add, after_remove in assignments
    )


@pytest.mark.parametrize(
    "weights", [[], [0, 0], [1, -1], [float("nan")], [float("inf")]]
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="Weights"):
        rendezvous_shard("id", weights)


def test_slot_assignment_is_independent_of_partitioning(spark, tmp_path):
    docs_df = materialize(
        make_documents_df(
            spark, make_edge_case_rows() + [(n, "text") for n in range(300)]
        )
    )
    assigned_rows = assign_shards(docs_df, "doc_id", [1, 3]).collect()
    assert_same_rows([row[:-2] for row in assigned_rows], docs_df.collect())
    assert_contiguous_slots(assigned_rows)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        write_shards(docs_df.repartition(5), "doc_id", [1, 3], str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards"))
        .select(*assigned_rows[0].asDict())
        .collect(),
        assigned_rows,
    )
    assert assign_shards(docs_df.limit(0), "doc_id", [1]).isEmpty()


def test_manifest_lists_sizes_checksums_and_shard_assignments(spark, tmp_path):
    texts = [None, "", "é😀", *map(str, range(500))]
    pq.write_table(
        make_arrow_table(DOC_SCHEMA, list(enumerate(texts))),
        tmp_path / "documents.parquet",
    )
    rows = sorted(document_shards(spark, str(tmp_path)).collect())
    encoded = [(text or "").encode() for text in texts]
    assert [row[1:4] for row in rows] == [
        (len(text) + 16, zlib.crc32(text), "key") for text in encoded
    ]
    assert {row.shard for row in rows} == set(range(40))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}
    assert_contiguous_slots(rows)
