"""Render chat logs as training text, dropping snapshots that are prefixes of longer conversations.

A conversation consists of the rows with one ``conv_id``, ordered by ``turn``. Conversations are compared by role
and text only. Duplicate rows and rows with a null ``conv_id`` are dropped. Null turn numbers sort last, and ties
are broken by a content digest. A null role defaults to ``unknown`` and null text to the empty string. Other columns
are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from salesmart.operators.lookup import lookup_join
from salesmart.operators.ordered import (
    SLICE_COLUMN,
    assign_range_slices,
    with_running_sums,
)
from salesmart.storage.scratch import materialize

# Conversations with more turns than this are split across multiple output rows.
TURNS_PER_PART = 1024

_TURN_KEY_COLUMNS = ["conv_id", "turn", "digest"]
_TURN_ORDER_COLUMNS = _TURN_KEY_COLUMNS[1:]
_NULL_TURN_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around each turn's role and text, and the role to train on."""

    before_role: str
    after_role: str
    after_text: str
    trained_role: str = "assistant"


CHAT_ML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")


def deduplicate_and_render_chats(
    turns: DataFrame,
    template: ChatTemplate = CHAT_ML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations that are not a prefix of a longer one, keeping the lowest ID among duplicates.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``trained_spans``. The spans are zero-based character
    offsets into ``text`` covering the text and closing delimiter of each turn of the trained role. ``part`` is 0
    unless a conversation exceeds ``turns_per_part`` turns, in which case it is split to limit row size.
    Concatenating its parts in order gives the full text.
    """
    turns = _normalize_turns(turns)
    prefixes = _compute_prefix_hashes(turns)
    part = floor((col("length") - 1) / turns_per_part)
    retained_parts = _deduplicate_by_prefix(prefixes).select(
        "conv_id", explode(sequence(lit(0), part)).alias("part")
    )
    overflow_turns = materialize(
        prefixes.filter(part > 0).select(*_TURN_KEY_COLUMNS, part.alias("part"))
    )
    turns_with_part = lookup_join(turns, overflow_turns, _TURN_KEY_COLUMNS).fillna(
        {"part": 0}
    )
    return _render_chats(
        turns_with_part.join(retained_parts, ["conv_id", "part"]).distinct(), template
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    role = coalesce("role", lit("unknown"))
    text = coalesce("text", lit(""))
    return turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_NULL_TURN_SENTINEL)).alias("turn"),
        unhex(sha2(concat_ws(":", F.length(role), role, text), 256)).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute the ``prefix`` hash and ``length`` up to each turn, flagging full conversations with ``is_whole``.

    The rolling hash is a pair of running sums over 64-bit hashes of each turn's content and position. The sums can
    be computed per range slice, so even a heavily skewed conversation is distributed across many tasks.
    """
    sliced_turns = assign_range_slices(
        turns.select(*_TURN_KEY_COLUMNS).distinct(), ["conv_id"], _TURN_ORDER_COLUMNS
    )
    numbered_turns = with_running_sums(
        sliced_turns.withColumn("turns", lit(1)),
        ["conv_id"],
        _TURN_ORDER_COLUMNS,
        ["turns"],
    )
    length = col("running_turns")
    hash_columns = [
        xxhash64(lit(name), length, "digest").cast("decimal(28)").alias(name)
        for name in ("low", "high")
    ]
    is_last_turn = (length == col("overall_turns")).alias("is_whole")
    turn_hashes = materialize(
        numbered_turns.select(
            *_TURN_KEY_COLUMNS,
            SLICE_COLUMN,
            *hash_columns,
            length.alias("length"),
            is_last_turn
        )
    )
    rolling_hashes = with_running_sums(
        turn_hashes, ["conv_id"], _TURN_ORDER_COLUMNS, ["low", "high"]
    )
    prefix_hash = struct("running_low", "running_high").alias("prefix")
    return materialize(
        rolling_hashes.select(*_TURN_KEY_COLUMNS, "length", "is_whole", prefix_hash)
    )


def _deduplicate_by_prefix(prefixes: DataFrame) -> DataFrame:
    """Return the lowest ID of each distinct conversation whose hash matches no proper prefix of another."""
    proper_prefixes = (
        prefixes.filter(~col("is_whole")).select("prefix", "length").distinct()
    )
    # Deduplicate first, so both sides of the join have one row per hash even if many conversations share a prefix.
    unique_conversations = materialize(
        prefixes.filter("is_whole")
        .groupBy("prefix", "length")
        .agg(F.min("conv_id").alias("conv_id"))
    )
    return unique_conversations.join(proper_prefixes, ["prefix", "length"], "left_anti")


def _render_chats(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    body = concat("text", lit(template.after_text))
    rendered = concat(lit(template.before_role), "role", lit(template.after_role), body)
    running_window = Window.partitionBy("conv_id", "part").orderBy(*_TURN_ORDER_COLUMNS)
    turns_with_offsets = turns.withColumn(
        "end", F.sum(F.length(rendered)).over(running_window)
    )
    span = struct((col("end") - F.length(body)).alias("start"), "end")
    return turns_with_offsets.groupBy("conv_id", "part").agg(
        count("*").alias("n_turns"),
        array_join(
            _collect_sorted_list(struct(*_TURN_ORDER_COLUMNS, rendered.alias("text")))[
                "text"
            ],
            "",
        ).alias("text"),
        _collect_sorted_list(when(col("role") == template.trained_role, span)).alias(
            "trained_spans"
        ),
    )


def _collect_sorted_list(column: Column) -> Column:
    return sort_array(collect_list(column))
