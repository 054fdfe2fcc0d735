"""Test that models beat simple baselines on holdout data, predict every row, and have no target leakage."""

import math
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest

from salesmart.models import recommendations
from salesmart.models.categories import impute_product_category
from salesmart.models.customers import customer_segments, predict_customer_lapse
from salesmart.models.forecast import forecast_monthly_profit
from salesmart.models.margins import impute_missing_profit, predict_loss_lines
from salesmart.models.recommendations import recommend_products
from tests.awkward import make_edge_case_tables
from tests.building import make_order_line, make_product
from tests.comparing import assert_same_rows, collect_rows, sql_rows


@pytest.fixture(params=["medium_shop", "large_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def area_under_curve(predictions_df, label_col, score_col):
    """Return the ROC AUC: the probability that a positive row scores above a negative one, counting ties as half."""
    predictions = predictions_df.toPandas()
    labels = predictions[label_col]
    ranks = predictions[score_col].rank()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def get_expected_purchases(data_dir, year_condition):
    query = f"""
        SELECT customer_id, list(DISTINCT product_id) FROM enriched_lines
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND year {year_condition} GROUP BY ALL
    """
    return {
        customer_id: set(products)
        for customer_id, products in sql_rows(query, data_dir)
    }


def get_recommendations(spark, data_dir):
    products_by_customer = defaultdict(list)
    for row in recommend_products(spark, data_dir).orderBy("place").collect():
        products_by_customer[row.customer_id].append(row.product_id)
        assert row.place == len(products_by_customer[row.customer_id])
    return products_by_customer


def is_from_2024_on(row):
    return (row["order_date"] or "").endswith(("/2024", "/9999"))


def test_loss_model_meets_auc_threshold(spark, shop):
    assert (
        area_under_curve(predict_loss_lines(spark, shop), "is_loss", "loss_probability")
        >= 0.9
    )


def test_lapse_model_meets_auc_threshold(spark, shop):
    assert (
        area_under_curve(
            predict_customer_lapse(spark, shop), "lapsed", "lapse_probability"
        )
        >= 0.75
    )


def test_profit_imputation_beats_mean_baseline(spark, shop):
    [(mean,)] = sql_rows(
        "SELECT avg(profit) FROM enriched_lines WHERE row_id % 10 <> 0", shop
    )
    holdout = (
        impute_missing_profit(spark, shop).where("row_kind = 'holdout'").toPandas()
    )
    assert (holdout.profit - holdout.estimated_profit).abs().sum() <= 0.6 * (
        holdout.profit - mean
    ).abs().sum()


def test_category_imputation_meets_accuracy_threshold(spark, shop):
    holdout = (
        impute_product_category(spark, shop).where("row_kind = 'holdout'").collect()
    )
    assert sum(row[2:4] == row[4:6] for row in holdout) >= 0.7 * len(holdout)


def test_segments_are_compact(spark, shop):
    customers = customer_segments(spark, shop).toPandas()
    features = [
        np.log1p(customers.recency_days),
        np.log(customers.n_orders),
        np.arcsinh(customers.total_profit),
    ]
    points = np.column_stack(
        [(values - values.mean()) / values.std(ddof=0) for values in features]
    )
    clusters = customers.cluster_id.to_numpy()
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert distances[range(len(points)), clusters].sum() <= 0.4 * (points**2).sum()
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95


def test_customers_with_identical_features_share_a_segment(spark, shop_of):
    lines = [
        make_order_line(n, f"O{n}", customer_id=f"C{n}", profit=float(n % 2))
        for n in range(20)
    ]
    segments_df = customer_segments(spark, shop_of(raw_orders=lines))
    assert (
        segments_df.count() == 20
        and segments_df.select("total_profit", "cluster_id").distinct().count() == 2
    )


def test_recommendations_beat_popularity_baseline(spark, shop):
    train = get_expected_purchases(shop, "< 2024")
    holdout = get_expected_purchases(shop, ">= 2024")
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        key: list(islice((p for p in best_sellers if p not in purchased), 10))
        for key, purchased in train.items()
    }

    def count_hits(recommended):
        return sum(
            len(holdout.get(key, set()).intersection(products))
            for key, products in recommended.items()
        )

    assert count_hits(get_recommendations(spark, shop)) > count_hits(baseline)


def test_recommends_up_to_ten_unpurchased_products_per_customer(spark, awkward_shop):
    purchases = get_expected_purchases(awkward_shop, "< 2024")
    recommended = get_recommendations(spark, awkward_shop)
    sold_products = set().union(*purchases.values())
    assert set(recommended) <= set(purchases)
    for key, purchased in purchases.items():
        assert set(recommended[key]) <= sold_products - purchased
        assert (
            len(set(recommended[key]))
            == len(recommended[key])
            == min(10, len(sold_products - purchased))
        )


@pytest.mark.usefixtures("without_broadcasts")
def test_truncated_and_full_rankings_give_same_recommendations(
    spark, shop_of, monkeypatch
):
    lines = [
        make_order_line(
            n, f"O{n}", customer_id=f"C{math.isqrt(n)}", product_id=f"P{n * n % 101}"
        )
        for n in range(150)
    ]
    data_dir = shop_of(raw_orders=lines)
    from_top_ranks = get_recommendations(spark, data_dir)
    monkeypatch.setattr(recommendations, "_HEAD_RANKS", 1)
    assert (
        len(from_top_ranks) == 13
        and get_recommendations(spark, data_dir) == from_top_ranks
    )


def test_forecast_beats_prior_year_average_baseline(spark, large_shop):
    query = "SELECT category, total_profit / 12 FROM profit_by_year_category WHERE year = 2023"
    baseline = dict(sql_rows(query, large_shop))
    forecasts = forecast_monthly_profit(spark, large_shop).collect()
    forecast_error = sum(
        abs(row.actual_profit - row.forecast_profit) for row in forecasts
    )
    assert forecast_error < sum(
        abs(row.actual_profit - (baseline.get(row.category) or 0)) for row in forecasts
    )


@pytest.mark.parametrize(
    ("job", "expected_keys", "answers", "table", "is_withheld", "change"),
    [
        (
            predict_loss_lines,
            "SELECT row_id, profit < 0 FROM enriched_lines WHERE year >= 2024 AND profit IS NOT NULL",
            ["row_id", "loss_probability"],
            "raw_orders",
            lambda row: is_from_2024_on(row)
            and math.isfinite(row["profit"] or math.inf),
            {"profit": -500.0},
        ),
        (
            impute_missing_profit,
            "SELECT row_id, if(profit IS NULL, 'missing', 'holdout'), profit::DOUBLE FROM enriched_lines"
            " WHERE profit IS NULL OR row_id % 10 = 0",
            ["row_id", "estimated_profit"],
            "raw_orders",
            lambda row: row["row_id"] % 10 == 0,
            {"profit": -500.0},
        ),
        (
            impute_product_category,
            "SELECT DISTINCT product_id, if(p.category IS NULL, 'missing', 'holdout'), p.category, p.sub_category"
            " FROM raw_products LEFT JOIN refine_products p USING (product_id)"
            " WHERE product_id LIKE '%0' OR product_id IS NOT NULL AND p.category IS NULL",
            ["product_id", "suggested_category", "suggested_sub_category"],
            "raw_products",
            lambda row: (row["product_id"] or "").endswith("0"),
            {"category": "Withheld"},
        ),
        (
            predict_customer_lapse,
            "SELECT customer_id, count(*) FILTER (year < 2024) AS n, count(*) FILTER (year = 2024) = 0"
            " FROM enriched_orders WHERE customer_id IS NOT NULL GROUP BY ALL HAVING n > 0",
            ["customer_id", "lapse_probability"],
            "raw_orders",
            is_from_2024_on,
            {"customer_id": "C7"},
        ),
        (
            forecast_monthly_profit,
            "SELECT DISTINCT category, make_date(2024, unnest(range(1, 13)), 1) FROM enriched_orders"
            " WHERE year < 2024 AND category IS NOT NULL",
            ["category", "order_month", "forecast_profit"],
            "raw_orders",
            is_from_2024_on,
            {"profit": -500.0, "order_date": "1/1/2024"},
        ),
    ],
    ids=["losses", "profit", "categories", "lapse", "forecast"],
)
def test_predicts_edge_case_rows_without_holdout_leakage(
    spark, shop_of, job, expected_keys, answers, table, is_withheld, change
):
    tables = make_edge_case_tables()
    # Keep one row per product so that changing its category can't affect which row deduplication selects.
    tables["raw_products"] = list(
        {row["product_id"]: row for row in tables["raw_products"]}.values()
    )
    data_dir = shop_of(**tables)
    result_df = job(spark, data_dir)
    expected = sql_rows(expected_keys, data_dir)
    assert_same_rows([row[: len(expected[0])] for row in result_df.collect()], expected)
    predictions = collect_rows(result_df.select(answers))
    assert all(
        math.isfinite(row[-1]) if isinstance(row[-1], float) else row[-1] is not None
        for row in predictions
    )

    tables[table] = [row | change if is_withheld(row) else row for row in tables[table]]
    assert_same_rows(
        job(spark, shop_of(**tables)).select(answers).collect(), predictions
    )


def test_later_purchases_do_not_affect_recommendations(spark, shop_of, awkward_shop):
    train_rows = [
        row for row in make_edge_case_tables()["raw_orders"] if not is_from_2024_on(row)
    ]
    assert get_recommendations(
        spark, shop_of(raw_orders=train_rows[::-1])
    ) == get_recommendations(spark, awkward_shop)


def test_forecasts_category_without_recent_sales(spark, shop_of):
    lines = [
        make_order_line(1, "A", order_date="1/3/2020", product_id="P2", profit=100.0),
        make_order_line(2, "B"),
    ]
    data_dir = shop_of(
        raw_orders=lines,
        raw_products=[make_product("P1"), make_product("P2", "Garden")],
    )
    forecasts = (
        forecast_monthly_profit(spark, data_dir).where("category = 'Garden'").collect()
    )
    assert sum(row.forecast_profit for row in forecasts) == pytest.approx(
        100 * 0.7**3 / (1 + 0.7**3), abs=0.01
    )


def test_profit_imputation_fits_large_margins_and_ignores_outlier(spark, shop_of):
    lines = [
        make_order_line(n, f"O{n}", profit=1e25 if n == 1 else 70.0) for n in range(300)
    ]
    estimates = impute_missing_profit(spark, shop_of(raw_orders=lines)).collect()
    assert [row.estimated_profit for row in estimates] == pytest.approx(
        [70] * 30, abs=0.5
    )
