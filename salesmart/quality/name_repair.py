"""Repair names that still have split or merged words, incorrect case or missing letters after basic cleaning."""

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    desc,
    element_at,
    explode,
    get,
    greatest,
    initcap,
    least,
    left,
    length,
    levenshtein,
    lit,
    lower,
    map_from_entries,
    overlay,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from salesmart.functions import clean_name
from salesmart.operators.lookup import lookup_join
from salesmart.operators.near_match import find_single_edit_matches
from salesmart.operators.records import first_per_key
from salesmart.quality.contacts import compare_raw_and_cleaned_contacts
from salesmart.sources import read_table
from salesmart.storage.scratch import materialize

# Without email evidence, a word that occurs only once is replaced only if exactly one other word is within one
# edit and that word occurs at least this many times.
_MIN_WORD_SUPPORT = 2

_WORD_PATTERN = r"[A-Z][a-z]*+(?:[A-Z][a-z]++)*+"
_PARTICLE_PATTERN = r"(?:de|del|della|der|den|di|da|du|la|le|van|von|bin|al) "
_VALID_NAME_PATTERN = rf"^{_WORD_PATTERN}(?:-{_WORD_PATTERN})*+(?: (?:{_PARTICLE_PATTERN})*+{_WORD_PATTERN}(?:-{_WORD_PATTERN})*+)++\z"
# A non-ASCII letter, or a digit or symbol between two letters, may be a corrupted letter.
_CORRUPT_LETTER_PATTERN = (
    r"[\p{L}&&[^A-Za-z]]|(?<=\p{L})[^\p{L}\p{M}\p{Z}\s'’.-](?=\p{L})"
)

# Maps accented Latin letters to their ASCII base letters.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def repair_names(customers: DataFrame) -> DataFrame:
    """Derive a ``repaired_name`` per ``customer_id`` from ``raw_name``, cleaned ``customer_name`` and ``raw_email``.

    Well-formed names supply the vocabulary, and their letters are left unchanged. ``evidence`` is the first of
    these that applies:

    * ``email``: the email address matches the name, apart from corrupted letters. A name that is empty after
      cleaning is taken from an address that consists of a known given name and a known family name.
    * ``vocabulary``: the letters split into a known given name and a known family name.
    * ``spelling``: stripping accents instead of dropping letters, keeping the apostrophe in ``O'Neil``, or
      normalizing whitespace and case changes the name.
    * ``sound``: the name is already well formed.
    * ``none``: the name is malformed, but no evidence supports a change.

    ``addressed`` lists the words in the local part of the email address (before the ``@``).
    """
    unaccented_name = translate(
        "raw_name", "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    n_corrupt = regexp_count("raw_name", lit(_CORRUPT_LETTER_PATTERN))
    email_local_part = substring_index(lower(coalesce("raw_email", lit(""))), "@", 1)
    names = materialize(
        customers.select(
            "customer_id",
            "raw_name",
            "customer_name",
            clean_name(regexp_replace(unaccented_name, r"\p{Z}", " ")).alias(
                "plain_name"
            ),
            regexp_extract_all(email_local_part, lit("([a-z]{2,})")).alias("addressed"),
            n_corrupt.alias("n_lost"),
            ((n_corrupt == 0) & col("customer_name").rlike(_VALID_NAME_PATTERN)).alias(
                "is_sound"
            ),
        )
    )
    vocabulary = materialize(_build_vocabulary(names.filter("is_sound")))
    candidates = _match_candidates_to_vocabulary(
        _generate_name_candidates(names.filter(~col("is_sound")), vocabulary),
        vocabulary,
    )
    best_candidates = first_per_key(
        candidates,
        ["customer_id"],
        ["evidence", "n_restored", desc("support"), "reading"],
    )

    cased_name = when(col("is_sound"), col("customer_name")).otherwise(
        _normalize_name_case(col("plain_name"))
    )
    normalized_name = _restore_apostrophe(cased_name)
    fallback_evidence = when(normalized_name != col("customer_name"), "spelling").when(
        col("is_sound"), "sound"
    )
    return names.join(
        best_candidates.select("customer_id", "reading", "evidence"),
        "customer_id",
        "left",
    ).select(
        "customer_id",
        "raw_name",
        "customer_name",
        coalesce("reading", normalized_name).alias("repaired_name"),
        coalesce("evidence", fallback_evidence, lit("none")).alias("evidence"),
        "addressed",
    )


def correct_typos(names: DataFrame) -> DataFrame:
    """Replace misspelled words in the output of :func:`repair_names` with more frequent words one edit away.

    A word is replaced only if no customer's email confirms its current spelling, and either the customer's own
    email contains the replacement, or the word occurs once and has exactly one single-edit match. Corrected names
    have ``evidence`` set to ``typing_error``.
    """
    name_parts = split("repaired_name", " ")
    names = materialize(names)
    tokens = names.select(
        "*", posexplode(name_parts).alias("position", "spelling")
    ).withColumn("word", lower("spelling"))
    word_stats = materialize(
        tokens.filter(length("word") > 1)
        .groupBy("word")
        .agg(
            F.min("spelling").alias("spelling"),
            count("*").alias("bearers"),
            bool_or(array_contains("addressed", col("word"))).alias("attested"),
        )
    )
    near_matches = (
        find_single_edit_matches(word_stats, "spelling", "word", [])
        .join(word_stats.filter(~col("attested")), "spelling")
        .join(
            word_stats.select(
                col("spelling").alias("other"), col("bearers").alias("support")
            ),
            "other",
        )
    )
    is_likely_typo = (
        (count("*") == 1)
        & (F.max("bearers") == 1)
        & (F.max("support") >= _MIN_WORD_SUPPORT)
    )
    # The collected lists stay small: the alphabet size bounds the number of single-edit matches per word.
    candidates = near_matches.groupBy("word").agg(
        collect_list(when(col("support") > col("bearers"), col("other"))).alias(
            "commoner"
        ),
        when(is_likely_typo, F.max("other")).alias("likely"),
    )
    unmatched_email_words = array_except(
        "addressed", split(lower("repaired_name"), " ")
    )
    email_matches = F.filter(
        "commoner", lambda word: array_contains(unmatched_email_words, lower(word))
    )
    replacement = coalesce(array_min(email_matches), "likely")
    corrections = (
        lookup_join(tokens, candidates, "word")
        .withColumn("better", replacement)
        .dropna(subset="better")
        .groupBy("customer_id")
    )
    corrections = corrections.agg(
        map_from_entries(collect_list(struct("position", "better"))).alias("fixes")
    )
    updated_columns = {
        "repaired_name": array_join(
            transform(name_parts, lambda word, i: coalesce(col("fixes")[i], word)), " "
        ),
        "evidence": when(col("fixes").isNull(), col("evidence")).otherwise(
            "typing_error"
        ),
    }
    return (
        names.join(corrections, "customer_id", "left")
        .withColumns(updated_columns)
        .drop("fixes")
    )


def repair_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's raw, cleaned and repaired name, with the evidence for the repair."""
    customers = compare_raw_and_cleaned_contacts(
        read_table(spark, data_dir, "raw_customers")
    )
    return correct_typos(repair_names(customers)).drop("addressed")


def _build_vocabulary(valid_names: DataFrame) -> DataFrame:
    """Map each ``role`` and hashed lowercase ``form`` to its most likely word: an exact match or one a letter longer.

    Every word of a name except the last may be a given name, and every word except the first a family name.
    """
    name_parts = split("customer_name", " ")
    role_columns = [
        F.slice(name_parts, start, size(name_parts) - 1).alias(role)
        for start, role in enumerate(("given", "family"), 1)
    ]
    words = valid_names.select(*role_columns).unpivot(
        [], ["given", "family"], "role", "words"
    )
    words = words.select("role", explode("words").alias("word")).filter(
        col("word").rlike("^[A-Z].")
    )
    word_counts = words.groupBy("role", "word").agg(count("*").alias("bearers"))
    # Generate single-letter deletions. Position 0 leaves the word unchanged.
    variants = word_counts.withColumn(
        "omitted", explode(sequence(lit(0), length("word")))
    )
    n_restored = least("omitted", lit(1))
    variant = _normalize_letters(
        overlay("word", lit(""), greatest("omitted", lit(1)), n_restored)
    )
    variants = variants.withColumns(
        {"form": xxhash64(variant), "length": length(variant), "restored": n_restored}
    )
    return first_per_key(
        variants, ["role", "form"], ["restored", desc("bearers"), "word"]
    )


def _generate_name_candidates(
    invalid_names: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Generate candidate ``given``, ``middle`` and ``family`` parts for each name.

    Candidates come from the email's words (all of them or any adjacent pair) and from every split of the name into
    two parts whose lengths occur in the vocabulary. Even a very large vocabulary has few distinct lengths.
    """
    name_letters = _normalize_letters(col("plain_name"))
    email_words = col("spelled")
    bigrams = transform("addressed", lambda _, i: F.slice("addressed", i + 1, 2))
    matches_email = (name_letters != "") & (
        levenshtein(name_letters, array_join(email_words, "")) <= col("n_lost")
    )
    email_candidates = (
        invalid_names.withColumn(
            "spelled", explode(array_union(bigrams, array("addressed")))
        )
        .filter((size(email_words) > 1) & (matches_email | (name_letters == "")))
        .select(
            "customer_id",
            lit("email").alias("evidence"),
            get(email_words, 0).alias("given"),
            transform(
                F.slice(email_words, 2, size(email_words) - 2),
                lambda word: initcap(word),
            ).alias("middle"),
            element_at(email_words, -1).alias("family"),
            matches_email.alias("confirmed"),
            lit(0).alias("n_lost"),
        )
    )
    lengths = lit(vocabulary.agg(collect_set("length")).first()[0]).cast("array<int>")
    letters = col("letters")
    split_position = col("cut")
    split_candidates = (
        invalid_names.withColumn(
            "letters",
            explode(
                array_distinct(
                    array(name_letters, _normalize_letters(col("customer_name")))
                )
            ),
        )
        .withColumn(
            "cut",
            explode(
                F.filter(
                    lengths, lambda n: array_contains(lengths, length(letters) - n)
                )
            ),
        )
        .select(
            "customer_id",
            lit("vocabulary").alias("evidence"),
            left(letters, split_position).alias("given"),
            substr(letters, split_position + 1).alias("family"),
            lit(False).alias("confirmed"),
            "n_lost",
        )
    )
    return email_candidates.unionByName(split_candidates, allowMissingColumns=True)


def _match_candidates_to_vocabulary(
    candidates: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Keep candidates that are confirmed by email or consist of known words, applying the vocabulary's spelling."""
    candidates = candidates.withColumns(
        {f"{role}_form": xxhash64(role) for role in ("given", "family")}
    )
    matched, words = candidates, []
    for role in ("given", "family"):
        role_vocabulary = vocabulary.filter(col("role") == role).select(
            "form", struct("word", "bearers", "restored")
        )
        matched = lookup_join(
            matched,
            role_vocabulary.toDF(f"{role}_form", f"known_{role}"),
            f"{role}_form",
            candidates,
        )
        within_edit_limit = col(f"known_{role}.restored") <= col("n_lost")
        words.append(
            when(within_edit_limit, col(f"known_{role}.word")).otherwise(initcap(role))
        )
    scored = matched.withColumns(
        {
            "reading": concat_ws(" ", words[0], "middle", words[1]),
            "n_restored": col("known_given.restored") + col("known_family.restored"),
            "support": least("known_given.bearers", "known_family.bearers"),
        }
    )
    return scored.filter(col("confirmed") | (col("n_restored") <= col("n_lost")))


def _normalize_letters(text: Column) -> Column:
    return regexp_replace(lower(text), "[^a-z]", "")


def _normalize_name_case(name: Column) -> Column:
    """Capitalize each word unless the name already has valid casing, such as ``Ann McKay``."""
    capitalized = array_join(
        transform(split(name, "-"), lambda part: initcap(part)), "-"
    )
    return when(
        name.rlike(_VALID_NAME_PATTERN) | name.rlike(rf"^{_WORD_PATTERN}\z"), name
    ).otherwise(capitalized)


def _restore_apostrophe(name: Column) -> Column:
    restored = regexp_replace(name, r"\b([A-Z])(?=[A-Z][a-z])", "$1'")
    return when(col("raw_name").rlike(r"\b[A-Z]['’][A-Z][a-z]"), restored).otherwise(
        name
    )
