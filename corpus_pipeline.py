"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the output of the previous stage. All but the last preserve the input columns, and handle nulls,
duplicate rows and empty tables the same way as their operators in ``salesmart.llm``.
"""

import argparse
import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from salesmart.llm.corpus import read_corpus_table
from salesmart.llm.decontamination import drop_contaminated
from salesmart.llm.jaccard import drop_near_duplicates
from salesmart.llm.jobs import train_quality_classifier
from salesmart.llm.packing import pack_pieces
from salesmart.llm.passages import cut_repeated_passages
from salesmart.llm.quality import drop_low_quality
from salesmart.llm.tokens import tokenize_into_pieces
from salesmart.session import build_session
from salesmart.sources.files import escape_glob
from salesmart.storage.folders import find_glob_match
from salesmart.storage.scratch import (
    iterate_until_done,
    materialize,
    short_lived_scratch,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table in ``sf_dir``."""
    return drop_low_quality(docs, train_quality_classifier(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, drop blank documents, and recompute ``n_chars``."""
    deduplicated = cut_repeated_passages(docs).filter(col("text").rlike(r"\S"))
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a sequence of at most 2048 tokens."""
    return pack_pieces(tokenize_into_pieces(docs))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet.

    A stage's tables are freed once the next stage finishes, so scratch space holds data for at most two stages.
    """
    pending_stages = [stage for _, stage in STAGES]

    def run_next_stage(docs: DataFrame) -> tuple[DataFrame, bool]:
        result = pending_stages.pop(0)(spark, docs, sf_dir)
        return (materialize(result), False) if pending_stages else (result, True)

    return iterate_until_done(
        run_next_stage, read_corpus_table(spark, sf_dir, "documents")
    )


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, checkpoint_dir: str
) -> dict[str, str]:
    """Like :func:`run`, but checkpoint every stage in ``checkpoint_dir`` and return the output paths by stage.

    A restarted run resumes from the first incomplete stage, so use a separate directory for each version of a
    corpus. Each stage attempt writes to a new subdirectory; nothing is ever overwritten.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_paths = {}
    for name, stage in STAGES:
        if success_marker := find_glob_match(
            spark, f"{escape_glob(checkpoint_dir)}/{name}/*/_SUCCESS"
        ):
            output_paths[name] = posixpath.dirname(success_marker)
        else:
            output_paths[name] = f"{checkpoint_dir}/{name}/{uuid.uuid4().hex}"
            with short_lived_scratch(spark):
                stage(spark, docs, sf_dir).write.parquet(output_paths[name])
        docs = spark.read.parquet(escape_glob(output_paths[name]))
    return output_paths


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the stages' results; name it again to resume",
    )
    options = parser.parse_args(argv)
    spark = build_session()
    for name, path in run_with_checkpoints(spark, options.data, options.output).items():
        print(name, spark.read.parquet(escape_glob(path)).count(), path, sep="\t")


if __name__ == "__main__":
    main()
