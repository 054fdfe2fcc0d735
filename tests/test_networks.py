"""Test basket analysis, PageRank, connected components and fuzzy matching against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import duckdb
import numpy as np
import pytest

from salesmart.operators.baskets import Baskets
from salesmart.operators.centrality import page_rank
from salesmart.operators.components import connected_components
from salesmart.operators.grid import GRID_SETTINGS, GridLookup
from salesmart.operators.lookup import KeyFrequencies, RepeatedLookup
from salesmart.operators.near_match import find_single_edit_matches
from salesmart.reports.products import product_copurchase_rank
from salesmart.session import session_settings
from tests.building import make_df
from tests.comparing import assert_same_rows, sql_rows
from tests.counting import counting_rows


def generate_skewed_entries():
    """Generate mostly small baskets, a few spanning many tiles, a hot item, and null and duplicate entries."""
    rng = random.Random(4)
    sizes = [110, 60, 45, 40, 30, 25] + [rng.randint(1, 4) for _ in range(150)]
    entries = [
        (f"B{n}", f"I{item}")
        for n, size in enumerate(sizes)
        for item in rng.sample(range(120), size)
    ]
    entries += [(f"B{n}", "best") for n in range(0, len(sizes), 2)]
    return (
        entries
        + entries[:50]
        + [(None, "I1"), ("B9", None), ("", ""), ("", "I1")]
        + [("alone", "lonely")] * 40
    )


def count_cooccurrences(entries):
    baskets = defaultdict(set)
    for basket, item in entries:
        if basket is not None and item is not None:
            baskets[basket].add(item)
    return Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )


def compute_exact_pagerank(entries):
    """Return each item's degree, strength and PageRank score, solving the linear system directly."""
    pair_counts = count_cooccurrences(entries)
    index = {
        item: i
        for i, item in enumerate({item for pair in pair_counts for item in pair})
    }
    weights = np.zeros((len(index), len(index)))
    for (a, b), n in pair_counts.items():
        weights[index[a], index[b]] = weights[index[b], index[a]] = n
    strength = weights.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * weights / strength,
        np.full(len(index), 0.15 / len(index)),
    )
    return {
        item: (
            np.count_nonzero(weights[i]),
            strength[i],
            pytest.approx(scores[i], rel=0.001),
        )
        for item, i in index.items()
    }


@pytest.fixture(scope="module")
def baskets(spark):
    return Baskets(
        make_df(spark, "basket string, item string", generate_skewed_entries()),
        "basket",
        "item",
        tile_size=8,
    )


def test_large_baskets_are_split_into_bounded_tiles(baskets):
    assert (
        max(len(tile["items"]) for tile in baskets.tiles.collect())
        <= 2 * baskets.tile_size
    )
    assert baskets.count == 158


@pytest.mark.parametrize("at_least", [1, 3])
def test_frequent_pairs_match_brute_force_counts(baskets, at_least):
    expected = [
        (a, b, n)
        for (a, b), n in count_cooccurrences(generate_skewed_entries()).items()
        if n >= at_least
    ]
    assert_same_rows(baskets.frequent_pairs(at_least).collect(), expected)


def test_counts_distinct_neighbours(baskets):
    expected = Counter(
        item for pair in count_cooccurrences(generate_skewed_entries()) for item in pair
    )
    assert dict(baskets.neighbour_counts().collect()) == expected


def test_identical_large_baskets_avoid_pair_enumeration(spark):
    baskets = Baskets(
        spark.range(80_000).selectExpr("id div 4000 AS basket", "id % 4000 AS item"),
        "basket",
        "item",
    )
    assert baskets.item_classes().beyond.isEmpty()
    assert dict(baskets.neighbour_counts().collect()) == dict.fromkeys(
        range(4000), 3999
    )


def test_page_rank_solves_its_equation(baskets):
    expected = {
        item: metrics[1:]
        for item, metrics in compute_exact_pagerank(generate_skewed_entries()).items()
    }
    assert {
        row.item: (row.strength, row.score) for row in page_rank(baskets).collect()
    } == expected


@pytest.mark.usefixtures("without_broadcasts")
def test_page_rank_is_unchanged_with_bucketed_edges(baskets):
    test_page_rank_solves_its_equation(baskets)


@pytest.mark.usefixtures("without_broadcasts")
def test_repeated_lookup_avoids_edge_shuffles_skew_and_table_leaks(spark):
    edges_df = spark.range(0, 30_000, 1, 32).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS item"
    )
    lookup = RepeatedLookup(KeyFrequencies(edges_df, "item"), "item")
    initial_tables = spark.catalog.listTables()
    for value in (1, 2):
        joined_df = lookup(
            spark.range(15_000).selectExpr("int(id) AS item", f"{value} AS value")
        )
        assert (
            joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
            == 1
        )
        assert dict(joined_df.groupBy("value").count().collect()) == {
            value: 19_999,
            None: 10_001,
        }
    partition_sizes = Counter(
        row[0]
        for row in joined_df.selectExpr("spark_partition_id()", "value").collect()
    )
    assert max(partition_sizes.values()) < 10_000
    assert spark.catalog.listTables() == initial_tables


@pytest.mark.usefixtures("without_broadcasts")
def test_grid_lookup_bounds_partitions_per_node_regardless_of_degree(spark):
    edges_df = spark.range(40_000).selectExpr(
        "if(id % 3 = 0, 0, id div 50) AS item", "id % 50 AS other"
    )
    lookup = GridLookup(KeyFrequencies(edges_df, "item"), "item", "other")
    with session_settings(spark, GRID_SETTINGS):
        joined_df = lookup(
            spark.range(800).selectExpr("int(id) AS item", "-id AS value")
        )
        assert (
            joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
            == 1
        )
        rows = joined_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert len(rows) == 40_000 and all(row.value == -row.item for row in rows)
    assert len({row.task for row in rows}) > lookup.side
    assert len({(row.task, row.other) for row in rows}) <= 50 * lookup.side


def test_product_copurchase_rank_handles_edge_cases(spark, awkward_shop):
    expected = compute_exact_pagerank(
        sql_rows("SELECT order_id, product_id FROM raw_orders", awkward_shop)
    )
    assert {
        row[0]: row[1:]
        for row in product_copurchase_rank(spark, awkward_shop).collect()
    } == expected


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = random.Random(5).sample(range(1000), 400)
    chain = nodes[:90]
    star = nodes[90:390]
    ring = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        *zip(ring, ring[1:] + ring[:1]),
        (-1, -1),
    ]
    expected = {
        node: min(group)
        for group in (chain, star, ring)
        for node in group
        if node != min(group)
    }
    assert_same_rows(
        connected_components(make_df(spark, "a int, b int", edges * 2)).collect(),
        expected.items(),
    )


@pytest.mark.parametrize("max_gaps", [3, 256])
def test_finds_all_single_edit_matches(spark, max_gaps):
    rng = random.Random(6)
    texts = {
        (rng.choice("xy"), "".join(rng.choices("ab ", k=rng.randrange(8))))
        for _ in range(160)
    }
    rows = [(row_id, town, text) for row_id, (town, text) in enumerate(texts)]
    pairs = [(a, b) for a, b in permutations(rows, 2) if a[1] == b[1]]
    text_columns = [[pair[side][2] for pair in pairs] for side in (0, 1)]
    distances = duckdb.execute(
        "SELECT levenshtein(unnest(?), unnest(?))", text_columns
    ).fetchall()
    expected = [
        (a[0], b[0]) for (a, b), (distance,) in zip(pairs, distances) if distance == 1
    ]
    matches_df = find_single_edit_matches(
        make_df(spark, "id int, town string, text string", rows),
        "id",
        "text",
        ["town"],
        max_gaps,
    )
    assert_same_rows(matches_df.collect(), expected)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    ("within", "max_gaps", "max_compared"),
    [(["town"], 256, 4), (["town"], 3, 1), ([], 256, 64)],
)
def test_single_edit_matching_handles_shared_prefixes_and_edge_cases(
    spark, within, max_gaps, max_compared
):
    rng = random.Random(7)
    texts = {"".join(rng.choices("aé ", k=rng.randrange(7))) for _ in range(100)}
    texts |= {
        "common" + "".join(rng.choices("ab-", k=rng.randrange(4, 7)))
        for _ in range(200)
    }
    texts = [None, *sorted(texts | {"", "a", "x" * 300, "x" * 301, "x" * 299 + "y"})]
    towns = [None, "x"] if within else [None]
    rows = [
        (row_id, town, text)
        for row_id, (town, text) in enumerate((a, b) for a in towns for b in texts)
    ]
    input_df = make_df(
        spark, "id int, town string, text string", [*rows, (None, None, "b")]
    )
    all_pairs_df = input_df.crossJoin(
        input_df.toDF("other", "other_town", "other_text")
    )
    expected_df = all_pairs_df.filter(
        "id <> other AND town <=> other_town AND levenshtein(text, other_text) = 1"
    )
    matches_df = find_single_edit_matches(
        input_df, "id", "text", within, max_gaps, max_compared
    )
    assert_same_rows(matches_df.collect(), expected_df.select("id", "other").collect())


@pytest.mark.usefixtures("without_broadcasts")
def test_shuffled_row_count_is_bounded_regardless_of_text_length(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcdefgh", k=40)) for _ in range(200)]
    input_df = make_df(
        spark, "id int, text string", list(enumerate([texts[0][1:], *texts]))
    )
    with counting_rows(spark) as row_counts:
        assert_same_rows(
            find_single_edit_matches(input_df, "id", "text", []).collect(),
            [(0, 1), (1, 0)],
        )
    assert len(texts) < row_counts["shuffled"] < 10 * len(texts)
