"""Tests for the corpus pipeline, using synthetic documents with one case per stage."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error

from corpus_pipeline import STAGES, main, run, run_with_checkpoints
from salesmart.storage.folders import exists
from salesmart.storage.scratch import materialize
from tests.building import make_arrow_table
from tests.llm.corpora import (
    make_edge_case_rows,
    random_words,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(data_dir, docs=(), labels=(), items=()):
    tables = {
        "documents": make_arrow_table(DOCUMENT_SCHEMA, docs),
        "labels": make_arrow_table("doc_id bigint, quality int", labels),
        "benchmark": make_arrow_table("item_id bigint, text string", items),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = random_words("passage", 60)
    benchmark_item = random_words("item", 20)
    texts = {n: random_words(n, 80) for n in range(20)} | {
        n: [f"{word}!!" for word in random_words(n, 80)] for n in range(20, 30)
    }
    texts |= {
        30: texts[0][:-1],
        31: random_words(31, 40) + passage,
        32: passage + random_words(32, 40),
        33: passage,
        34: random_words(34, 40) + benchmark_item[:9] + benchmark_item[10:],
    }
    rows = [
        (doc_id, " ".join(words)) for doc_id, words in texts.items()
    ] + make_edge_case_rows()
    labels = [(n, int(n < 20)) for n in range(-8, 26)] + [(2**62, 1)]
    data_dir = write_corpus(tmp_path, rows, labels, [(1, " ".join(benchmark_item))])

    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    expected_dtypes = docs_df.dtypes
    remaining_ids = {doc_id for doc_id, _ in rows} - {None}
    dropped_by_stage = []
    for _, stage in STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == expected_dtypes
        rows_by_id = {row.doc_id: row for row in docs_df.collect()}
        dropped_by_stage.append(remaining_ids - set(rows_by_id))
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [
        set(range(20, 30)),
        {30, 2**62},
        {33, -1, -2, -3, -4},
        {34},
    ]
    assert (rows_by_id[31].text, rows_by_id[32].text) == (
        " ".join(texts[31]),
        " ".join(random_words(32, 40)),
    )
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())
    assert {
        row.doc_id for row in STAGES[-1][1](spark, docs_df, data_dir).collect()
    } == remaining_ids


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert run(spark, write_corpus(tmp_path, items=[(1, "an item")])).isEmpty()


def make_drop_stage(doc_id, input_files):
    """Return a (name, stage) pair whose stage drops ``doc_id`` and appends its first input file to ``input_files``."""

    def stage(spark, docs_df, sf_dir):
        input_files.append(docs_df.inputFiles()[0])
        return docs_df.filter(col("doc_id") != doc_id)

    return f"without_{doc_id}", stage


def test_deletes_intermediate_results_from_scratch_space(spark, tmp_path, monkeypatch):
    input_files = []
    monkeypatch.setattr(
        "corpus_pipeline.STAGES",
        [make_drop_stage(doc_id, input_files) for doc_id in range(3)],
    )
    result_df = run(
        spark, write_corpus(tmp_path, [(doc_id, "text") for doc_id in range(4)])
    )
    assert [row.doc_id for row in result_df.collect()] == [3]
    assert [exists(spark, file) for file in input_files] == [True, False, False]


def test_failed_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch, capsys):
    data_dir = write_corpus(tmp_path, [(doc_id, "text") for doc_id in range(4)])
    output_dir = str(tmp_path / "out [1]")
    input_files = []
    stages = [make_drop_stage(doc_id, input_files) for doc_id in range(3)]
    failing_stage = (
        "without_1",
        lambda spark, docs_df, sf_dir: docs_df.filter(
            raise_error("stopped on purpose").isNull()
        ),
    )
    monkeypatch.setattr("corpus_pipeline.STAGES", [stages[0], failing_stage, stages[2]])
    with pytest.raises(Exception, match="stopped on purpose"):
        run_with_checkpoints(spark, data_dir, output_dir)
    monkeypatch.setattr("corpus_pipeline.STAGES", stages)
    main(["--data", data_dir, "--output", output_dir])
    stage_counts = [
        line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()
    ]
    assert stage_counts == [["without_0", "3"], ["without_1", "2"], ["without_2", "1"]]
    assert len(input_files) == len(stages)
