"""Jobs that run each operator on its full input table in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    inline,
    length,
    lit,
    struct,
)

from salesmart.llm.backoff import backoff_scores
from salesmart.llm.chats import deduplicate_and_render_chats
from salesmart.llm.corpus import read_corpus_table
from salesmart.llm.decontamination import find_benchmark_leaks
from salesmart.llm.hamming import nearest_codes, binary_quantize
from salesmart.llm.jaccard import jaccard_components
from salesmart.llm.packing import pack_pieces
from salesmart.llm.passages import cut_repeated_passages
from salesmart.llm.quality import QualityModel, fit_quality_model, quality_score
from salesmart.llm.sharding import assign_shards, rendezvous_shard
from salesmart.llm.tokens import tokenize_into_pieces
from salesmart.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from salesmart.operators.sizing import repartition_if_small

NUM_SHARDS = 40
# Storage overhead per record in bytes, excluding the text.
RECORD_OVERHEAD = 16
# Vectors whose id is divisible by this are used as search queries.
QUERY_STRIDE = 20
# (verdict, host, path) rules for filtering crawled pages.
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every twentieth embedding by Hamming distance on the sign bits."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    codes = vectors.select(
        col("vec_id").alias("id"), binary_quantize("embedding").alias("code")
    )
    return nearest_codes(codes, codes.filter(col("id") % QUERY_STRIDE == 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = quality_score("text", train_quality_classifier(spark, docs, data_dir))
    scored = repartition_if_small(docs).select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model built from all other documents."""
    return backoff_scores(read_corpus_table(spark, data_dir, "documents"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report the removed spans."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    removed_words = aggregate(
        "passages",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return cut_repeated_passages(docs, passages="passages").withColumn(
        "removed_words", removed_words
    )


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate benchmark items that appear in documents with up to 20% of their words edited."""
    return find_benchmark_leaks(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule. Pages that match no rule are allowed."""
    rules_array = array(*[struct(*map(lit, rule)) for rule in URL_RULES])
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rules_array))
        .toDF("verdict", "host", "path")
    )
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest for 40 equal shards: each document's size, checksum, location, and shard if scaled to 41."""
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    scaled_out_shard = rendezvous_shard("doc_id", [1] * (NUM_SHARDS + 1))
    return assign_shards(records, "doc_id", [1] * NUM_SHARDS).withColumn(
        "grown_shard", scaled_out_shard
    )


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop conversations that are a prefix of another, and render the rest as ChatML with training spans."""
    return deduplicate_and_render_chats(
        read_corpus_table(spark, data_dir, "conversations")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return a manifest of each piece's checksum and placement."""
    pieces = tokenize_into_pieces(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def train_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality classifier on ``docs`` using the labels in ``data_dir``, excluding the held-out test set."""
    return fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` falls in the one-third of documents held out from training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


JOBS = {
    job.__name__: job
    for job in (
        document_quality,
        language_model_scores,
        url_verdicts,
        near_duplicate_groups,
        texts_without_repeats,
        leaked_benchmark_items,
        nearest_embeddings,
        rendered_conversations,
        packed_documents,
        document_shards,
    )
}
