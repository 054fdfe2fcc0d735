"""Builders for small test corpora. All texts in these tests are synthetic."""

import random
import re
import string

import duckdb
from pyspark.sql.functions import lit

from salesmart.definitions import get_sql_definition
from tests.building import make_df
from tests.comparing import assert_same_rows

DOC_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row count size start end passages component component_id digest key place score quality block part piece length "
    "ids tile shingle item_id distance position rows window n prefix host path rule _salt _place _slice _piece"
).split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def random_words(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(words, n_edits, rng):
    """Return a copy of ``words`` with ``n_edits`` random substitutions, insertions or deletions."""
    words = list(words)
    for position in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        new_word = f"x{rng.randrange(10**6)}"
        words[position : position + 1] = rng.choice(
            [[new_word], [new_word, words[position]], []]
        )
    return words


def assign_doc_ids(texts, seed=0):
    """Convert texts or word lists to ``(doc_id, text)`` rows with randomly permuted ids."""
    ids = random.Random(seed).sample(range(len(texts)), len(texts))
    return [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in zip(ids, texts)
    ]


def make_edge_case_rows():
    """Return rows with null, blank, very long and non-ASCII texts, and null, negative, very large and duplicate ids."""
    long_text = " ".join(random_words("long", 30_000))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\v\f"),
        (-4, None),
        (-5, long_text),
        (2**62, long_text.upper() + " tail"),
        (-6, "z" * 100_000 + " É\u00a0é 😀 \x00"),
        (-7, "one row twice"),
        (-7, "one row twice"),
        (-8, "second text of one id"),
        (-8, "first text of one id"),
        (-8, None),
        (None, "a text without an id"),
    ]


def get_text_by_id(rows):
    """Map each non-null document id to its smallest text in byte order, with nulls last."""
    sorted_rows = sorted(
        rows, key=lambda row: (row[1] is None, (row[1] or "").encode()), reverse=True
    )
    return {doc_id: text for doc_id, text in sorted_rows if doc_id is not None}


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark, rows):
    return with_conflicting_columns(make_df(spark, DOC_SCHEMA, rows))


def assert_job_matches_sql(job, spark, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        assert_same_rows(
            job(spark, data_dir).collect(),
            connection.sql(get_sql_definition(job.__name__)).fetchall(),
        )
