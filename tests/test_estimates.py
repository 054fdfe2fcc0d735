"""Tests that approximate results stay within their documented error bounds."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from salesmart.reports.estimates import (
    approx_distinct_customers,
    approx_heavy_keys,
    approx_profit_quantiles,
    stratified_order_sample,
)
from tests.comparing import sql_rows


@pytest.fixture(params=["large_shop", "awkward_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def test_distinct_customers_are_within_five_percent(spark, shop):
    query = """
        SELECT ['year_category', 'year', 'category', 'all'][grouping(year, category) + 1], year, category,
               count(*), count(DISTINCT customer_id)
        FROM enriched_orders WHERE customer_id IS NOT NULL GROUP BY CUBE (year, category)
    """
    expected = {
        row[:3]: (row[3], pytest.approx(row[4], rel=0.05, abs=2))
        for row in sql_rows(query, shop)
    }
    assert {
        row[:3]: row[3:] for row in approx_distinct_customers(spark, shop).collect()
    } == expected


def test_quantiles_are_observed_values_within_rank_tolerance(spark, shop):
    query = """
        SELECT year, sub_category, list(profit::DOUBLE ORDER BY profit)
        FROM enriched_lines WHERE profit IS NOT NULL GROUP BY ALL
    """
    profits_by_group = {row[:2]: row[2] for row in sql_rows(query, shop)}
    quantiles = approx_profit_quantiles(spark, shop).collect()
    assert Counter(row[:3] for row in quantiles) == {
        (*key, pct): 1 for key in profits_by_group for pct in (1, 25, 50, 75, 99)
    }
    for *key, pct, n_lines, value in quantiles:
        profits = profits_by_group[tuple(key)]
        min_rank = bisect_left(profits, value) + 1
        max_rank = bisect_right(profits, value)
        tolerance = n_lines / 500 + 1
        assert n_lines == len(profits) and min_rank <= max_rank
        assert min_rank - tolerance <= n_lines * pct / 100 <= max_rank + tolerance


@pytest.mark.parametrize("dimension", ["customer", "product"])
def test_reports_all_heavy_hitters_and_no_infrequent_keys(spark, shop, dimension):
    query = f"SELECT {dimension}_id AS id, count(*) FROM enriched_lines WHERE id IS NOT NULL GROUP BY id"
    counts = Counter(dict(sql_rows(query, shop)))
    n = counts.total()
    heavy_hitters = {
        row.record_key: row
        for row in approx_heavy_keys(spark, shop).collect()
        if row.dimension == dimension
    }
    assert {key for key, count in counts.items() if count >= 0.005 * n} <= set(
        heavy_hitters
    )
    for key, row in heavy_hitters.items():
        assert (
            counts[key] >= 0.004 * n
            and abs(row.approx_lines - counts[key]) <= 0.001 * n
            and row.total_lines == n
        )


def test_order_sample_takes_ten_percent_per_stratum_and_estimates_total_profit(
    spark, large_shop
):
    query = "SELECT year, category, list(coalesce(profit, 0)::DOUBLE) FROM enriched_orders GROUP BY ALL"
    strata = {row[:2]: row[2] for row in sql_rows(query, large_shop)}
    sample_sizes = {
        key: math.ceil(len(profits) / 10) for key, profits in strata.items()
    }
    sample = stratified_order_sample(spark, large_shop).collect()
    assert Counter((row.year, row.category) for row in sample) == sample_sizes
    variance = sum(
        len(profits)
        * (len(profits) / sample_sizes[key] - 1)
        * statistics.pvariance(profits)
        for key, profits in strata.items()
    )
    estimate = sum(row.weight * (row.profit or 0) for row in sample)
    assert estimate == pytest.approx(
        sum(map(sum, strata.values())), abs=5 * math.sqrt(variance)
    )
