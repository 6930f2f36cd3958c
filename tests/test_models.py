"""Tests that check models against held-out data and reference solutions, and estimates against exact results."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, lit, struct, when

from tests import brute_force as brute
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.inputs import items, source_table, utc
from tillhouse.analytics import estimates
from tillhouse.analytics import queries as analytics
from tillhouse.baskets import queries as baskets
from tillhouse.models import (
    anomalies,
    forecasts,
    payment_risk,
    recommendations,
    segments,
)
from tillhouse.models import queries as models
from tillhouse.operators import frames
from tillhouse.sources.tables import read_source


def read_order_lines(data_dir):
    """Return each non-null order item merged with its order's columns."""
    return [
        order | item
        for order in brute.table(data_dir, "src_orders")
        for item in order["items"] or []
        if item
    ]


def test_recommendations_exclude_purchased_products_and_match_or_beat_popularity_baseline(
    spark, data_dir
):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    buyer_counts = defaultdict(Counter)
    for line in read_order_lines(data_dir):
        customer = line["tenant_id"], line["user_id"]
        if None not in customer and line["product_id"] and line["created_at"]:
            (
                train_purchases
                if line["created_at"] < utc(2024, 11, 1)
                else holdout_purchases
            )[customer].add(line["product_id"])
    for (tenant, _), products in train_purchases.items():
        buyer_counts[tenant].update(products)

    recs_by_customer = defaultdict(list)
    for tenant, user, *recommendation in sorted(
        collect_rows(models.product_recommendations(spark, data_dir))
    ):
        recs_by_customer[tenant, user].append(recommendation)
    assert recs_by_customer.keys() <= train_purchases.keys()

    hits = baseline_hits = 0
    for customer, products in train_purchases.items():
        popularity = buyer_counts[customer[0]]
        candidates = sorted(
            popularity.keys() - products,
            key=lambda product: (-popularity[product], product),
        )
        ranks, recommended_ids, scores = (
            [row[column] for row in recs_by_customer[customer]] for column in range(3)
        )
        assert ranks == list(range(1, min(5, len(candidates)) + 1))
        assert len(set(recommended_ids) & set(candidates)) == len(recommended_ids)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        hits += bool(holdout_purchases[customer] & set(recommended_ids))
        baseline_hits += bool(holdout_purchases[customer] & set(candidates[:5]))
    assert hits >= baseline_hits


def test_recommends_remaining_products_when_most_of_the_catalog_is_purchased(spark):
    def make_order(user, products):
        return {
            "tenant_id": "t",
            "user_id": user,
            "created_at": utc(2024, 1, 1),
            "items": items(*products),
        }

    catalog = [(f"p{i:02d}", 1) for i in range(40)]
    orders_df = source_table(
        spark,
        "orders",
        [make_order("all", catalog), make_order("most", catalog[:3] + catalog[4:37])],
    )
    result_df = recommendations.recommend(orders_df, date(2025, 1, 1), count=3).select(
        "user_id", "rec_rank", "product_id"
    )
    assert_same_rows(
        result_df, [("most", 1, "p03"), ("most", 2, "p37"), ("most", 3, "p38")]
    )


def test_large_orders_skip_pair_generation_but_count_toward_support(spark):
    def make_order(user, products):
        order_items = items(*[(product, 1) for product in products])
        return {
            "tenant_id": "t",
            "user_id": user,
            "order_id": user,
            "created_at": utc(2024, 1, 1),
            "items": order_items,
        }

    catalog = [f"p{i:05d}" for i in range(20_000)]
    orders = [
        make_order("all", catalog),
        make_order("again", catalog),
        make_order("pair", catalog[-2:]),
        make_order("one", catalog[-1:]),
    ]
    orders += [make_order(f"fan {i}", catalog[:1]) for i in range(2)]
    orders += [make_order(f"other {i}", [f"q{i}"]) for i in range(30)]
    result_df = recommendations.recommend(
        source_table(spark, "orders", orders), date(2025, 1, 1), count=2
    )
    # The top recommendation's association rule needs one small order plus both large ones to reach minimum support.
    assert_same_rows(
        result_df.where("user_id = 'one'").select("rec_rank", "product_id"),
        [(1, "p19998"), (2, "p00000")],
    )


def test_scoring_partition_count_scales_with_candidate_count(spark, monkeypatch):
    def make_order(user, product_indexes):
        order_items = items(*[(f"p{i}", 1) for i in product_indexes])
        return {
            "tenant_id": "t",
            "user_id": user,
            "order_id": user,
            "created_at": utc(2024, 1, 1),
            "items": order_items,
        }

    # Each customer buys five of six products, and each of the 3,000 purchases generates five candidates.
    orders_df = source_table(
        spark,
        "orders",
        [make_order(str(user), set(range(6)) - {user % 6}) for user in range(600)],
    )
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 500, raising=False)
    monkeypatch.setattr(recommendations, "_BAND_PLACES", 2, raising=False)
    result_df = recommendations.recommend(orders_df, date(2025, 1, 1))
    partition_counts = re.findall(
        r"hashpartitioning\(tenant_id#\d+, user_id#[^)]*, (\d+)\)",
        get_physical_plan(result_df),
    )
    assert max(map(int, partition_counts)) >= 3000 * 5 / 500
    expected_score = 5 * round(400 / 510, 6) + 5 / 6
    assert_same_rows(
        result_df,
        [("t", str(user), 1, f"p{user % 6}", expected_score) for user in range(600)],
    )


def test_every_settled_holdout_invoice_gets_a_probability(spark, odd_dir):
    scored_rows = collect_rows(models.invoice_failure_scores(spark, odd_dir))
    expected = [
        (row["tenant_id"], row["invoice_id"], row["status"] == "FAILED")
        for row in brute.table(odd_dir, "src_billing")
        if row["status"] in ("PAID", "FAILED")
        and row["created_at"]
        and row["created_at"] >= utc(2024, 10, 1)
    ]
    assert_same_rows([row[:3] for row in scored_rows], expected)
    assert all(0 <= row[3] <= 1 for row in scored_rows)


def test_failure_scores_meet_auc_and_calibration_thresholds_on_holdout(
    spark, sample_dir
):
    scored_pdf = models.invoice_failure_scores(spark, sample_dir).toArrow().to_pandas()
    failed_count = scored_pdf.failed.sum()
    paid_count = (~scored_pdf.failed).sum()
    roc_auc = (
        scored_pdf.probability.rank()[scored_pdf.failed].mean() - (failed_count + 1) / 2
    ) / paid_count
    assert roc_auc >= 0.68
    assert abs(scored_pdf.probability.mean() - scored_pdf.failed.mean()) <= 0.04


@pytest.mark.parametrize("earlier_statuses", [[], ["PAID"] * 3, ["PAID", "FAILED"]])
def test_failure_model_handles_insufficient_training_data(spark, earlier_statuses):
    train_rows = [
        {"status": status, "created_at": utc(2024, 1, 1)} for status in earlier_statuses
    ]
    billing_df = source_table(
        spark,
        "billing",
        [*train_rows, {"status": "FAILED", "created_at": utc(2024, 6, 1)}],
    )
    (prediction,) = payment_risk.backtest(billing_df, date(2024, 6, 1)).collect()
    assert 0 < prediction.probability <= 0.5 + 1e-9


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    customers_pdf = models.customer_segments(spark, sample_dir).toArrow().to_pandas()
    features = np.column_stack(
        [
            customers_pdf.recency_days,
            np.log1p(customers_pdf.order_count),
            np.log1p(customers_pdf.spend.clip(lower=0)),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids_pdf = pd.DataFrame(features).groupby(customers_pdf.segment).mean()
    squared_distances = ((features[:, None] - centroids_pdf.to_numpy()) ** 2).sum(
        axis=2
    )

    assert list(centroids_pdf.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.9
    assert (
        squared_distances[np.arange(len(features)), customers_pdf.segment].sum()
        <= 0.4 * (features**2).sum()
    )


def test_segments_include_rfm_features_for_every_customer(spark, odd_dir):
    orders_by_customer = defaultdict(list)
    for order in brute.table(odd_dir, "src_orders"):
        if None not in (order["tenant_id"], order["user_id"], order["created_at"]):
            orders_by_customer[order["tenant_id"], order["user_id"]].append(order)
    expected = [
        (
            *customer,
            (
                date(2025, 1, 1) - max(order["created_at"] for order in orders).date()
            ).days,
            len(orders),
            float(
                sum(
                    item["price"] or 0
                    for order in orders
                    for item in order["items"] or []
                    if item
                )
            ),
        )
        for customer, orders in orders_by_customer.items()
    ]
    assert_same_rows(models.customer_segments(spark, odd_dir).drop("segment"), expected)


@pytest.mark.parametrize("customers", [0, 1, 8])
def test_identical_customers_share_a_segment(spark, customers):
    rows = [
        {"tenant_id": "t", "user_id": str(user), "created_at": utc(2024, 1, 1)}
        for user in range(customers)
    ]
    result_df = segments.segment_customers(
        source_table(spark, "orders", rows), date(2025, 1, 1)
    )
    assert [row.segment for row in result_df.collect()] == [0] * customers


def test_sales_forecast_matches_least_squares_fit(spark, data_dir):
    daily_sales_by_tenant = defaultdict(Counter)
    for report in brute.table(data_dir, "src_reports"):
        sales = (report["data"] or {}).get("total_sales")
        if None not in (report["tenant_id"], report["created_at"], sales):
            daily_sales_by_tenant[report["tenant_id"]][
                report["created_at"].toordinal()
            ] += float(sales)

    expected = {}
    for tenant, sales in daily_sales_by_tenant.items():
        days = np.arange(min(sales), max(sales) + 8)
        if len(days) - 7 >= 28:
            design_matrix = np.column_stack([np.eye(7)[days % 7], days - days[0]])
            coefficients = np.linalg.lstsq(
                design_matrix[:-7], [sales[day] for day in days[:-7]]
            )[0]
            for day, value in zip(
                days[-7:], design_matrix[-7:] @ coefficients, strict=True
            ):
                expected[tenant, date.fromordinal(day)] = pytest.approx(
                    (value, coefficients[-1]), rel=1e-8, abs=1e-8
                )
    actual = collect_rows(models.tenant_sales_forecast(spark, data_dir))
    assert {row[:2]: row[2:] for row in actual} == expected
    assert len(actual) == len(expected) > 0


def test_sales_forecast_requires_four_weeks_of_history(spark):
    day_ranges = {"short": (1, 27), "enough": (1, 28)}
    reports = [
        {
            "tenant_id": tenant,
            "created_at": utc(2024, 1, day),
            "data": {"total_sales": Decimal(1)},
        }
        for tenant, days in day_ranges.items()
        for day in days
    ]
    forecast_df = forecasts.forecast_weekly_sales(
        source_table(spark, "reports", reports)
    )
    assert [row.tenant_id for row in forecast_df.collect()] == ["enough"] * 7


def test_demand_forecast_counts_units_without_data_leakage(spark, data_dir):
    cutoff = utc(2024, 12, 1)
    horizon = timedelta(days=28)
    sale_times_by_product = defaultdict(list)
    for line in read_order_lines(data_dir):
        if line["tenant_id"] is not None and line["product_id"] and line["created_at"]:
            sale_times_by_product[line["tenant_id"], line["product_id"]].append(
                line["created_at"]
            )
    expected = [
        (
            *product,
            sum(cutoff - horizon <= ts < cutoff for ts in sale_times),
            sum(cutoff <= ts < cutoff + horizon for ts in sale_times),
        )
        for product, sale_times in sale_times_by_product.items()
        if min(sale_times) < cutoff
    ]
    forecast_df = models.product_demand_forecast(spark, data_dir)
    assert_same_rows(forecast_df.drop("forecast_units"), expected)

    train_orders_df = read_source(spark, data_dir, "orders").where(
        col("created_at") < cutoff
    )
    train_only_forecast_df = forecasts.forecast_demand(train_orders_df, cutoff.date())
    assert_same_rows(
        forecast_df.drop("actual_units"),
        collect_rows(train_only_forecast_df.drop("actual_units")),
    )


def test_demand_forecast_beats_naive_four_week_baseline(spark, sample_dir):
    forecast_pdf = (
        models.product_demand_forecast(spark, sample_dir).toArrow().to_pandas()
    )
    error = (forecast_pdf.forecast_units - forecast_pdf.actual_units).abs().sum()
    naive_error = (forecast_pdf.recent_units - forecast_pdf.actual_units).abs().sum()
    assert (forecast_pdf.forecast_units >= 0).all()
    assert error <= 0.9 * naive_error


def test_injected_anomalies_rank_first_against_per_tenant_baselines(spark):
    rng, orders, invoices = Random(4), [], []

    def add_sale(
        tenant, invoice_id, total, billed_amount=None, method="card", delay_hours=None
    ):
        key = {"tenant_id": tenant, "order_id": invoice_id}
        ordered_at = utc(2024, 5, 1)
        orders.append(key | {"created_at": ordered_at, "items": items(("p", total))})
        invoiced_at = ordered_at + timedelta(hours=delay_hours or rng.uniform(1, 3))
        payment = {"method": method, "amount": Decimal(billed_amount or total)}
        invoices.append(
            key
            | {
                "invoice_id": invoice_id,
                "created_at": invoiced_at,
                "payment_details": payment,
            }
        )

    for i in range(500):
        add_sale("kiosk", f"k{i}", rng.randint(5, 15))
        add_sale("jeweller", f"j{i}", rng.randint(3000, 9000), method="transfer")
    add_sale("kiosk", "amount", 5000)
    add_sale("kiosk", "method", 10, method="transfer")
    add_sale("jeweller", "delay", 6000, method="transfer", delay_hours=-900)
    add_sale("jeweller", "order_total", 60, billed_amount=6000, method="transfer")

    ranked_df = anomalies.rank_invoices(
        source_table(spark, "billing", invoices), source_table(spark, "orders", orders)
    )
    rows = sorted(ranked_df.collect())
    assert {(row.invoice_id, row.main_reason) for row in rows[:4]} == {
        (aspect, aspect) for aspect in anomalies.ASPECTS
    }
    assert rows[0].needs_attention and not any(row.needs_attention for row in rows[4:])


def test_every_invoice_is_ranked_by_a_finite_score(spark, data_dir):
    rows = sorted(models.invoice_anomalies(spark, data_dir).collect())
    scores = [row.score for row in rows]
    assert [row.anomaly_rank for row in rows] == list(range(1, len(rows) + 1))
    assert scores == sorted(scores, reverse=True) and all(map(math.isfinite, scores))
    invoice_keys = {
        (row["tenant_id"], row["invoice_id"])
        for row in brute.table(data_dir, "src_billing")
    }
    assert {(row.tenant_id, row.invoice_id) for row in rows} == invoice_keys


def test_product_families_match_connected_components(spark, data_dir):
    products_by_order = defaultdict(set)
    for line in read_order_lines(data_dir):
        if (
            line["order_id"] is not None
            and line["product_id"]
            and line["price"] is not None
        ):
            products_by_order[line["order_id"]].add(line["product_id"])
    family_by_product = {
        product: {product}
        for basket in products_by_order.values()
        for product in basket
    }
    for (product_a, product_b), support in Counter(
        p
        for basket in products_by_order.values()
        for p in combinations(sorted(basket), 2)
    ).items():
        if support >= 3:
            merged_family = family_by_product[product_a] | family_by_product[product_b]
            family_by_product.update(dict.fromkeys(merged_family, merged_family))
    expected = [
        (product, min(members), len(members))
        for product, members in family_by_product.items()
    ]
    assert_same_rows(baskets.product_families(spark, data_dir), expected)


def test_buyer_estimates_are_within_tolerance_for_every_grouping_set(spark, data_dir):
    buyers = defaultdict(set)
    for order in brute.table(data_dir, "src_orders"):
        if None not in (order["tenant_id"], order["user_id"], order["created_at"]):
            for tenant in (order["tenant_id"], None):
                for month in (f"{order['created_at']:%Y-%m}", None):
                    buyers[tenant, month].add(order["user_id"])
    actual = {
        (tenant, month): count
        for tenant, month, count in collect_rows(
            analytics.estimated_buyers(spark, data_dir)
        )
    }
    assert actual == {
        group: pytest.approx(len(users), rel=0.05) for group, users in buyers.items()
    }


def test_quantile_estimates_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    amounts = defaultdict(list)
    for row in brute.table(data_dir, "src_billing"):
        amount = (row["payment_details"] or {}).get("amount")
        if None not in (row["tenant_id"], amount):
            for group in (row["tenant_id"], None):
                amounts[group].append(float(amount))
    actual = collect_rows(analytics.estimated_invoice_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in actual],
        [(group, len(values)) for group, values in amounts.items()],
    )
    for group, size, *quantiles in actual:
        sorted_amounts = sorted(amounts[group])
        tolerance = 0.005 * size + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(sorted_amounts, value) + 1
            max_rank = bisect_right(sorted_amounts, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * size <= max_rank + tolerance
            )


def test_quantile_estimates_stay_within_tolerance_beyond_sketch_capacity(spark):
    size = 1_000_003
    permuted_amount = (col("id") * 7919 % size).alias("amount")
    billing_df = spark.range(size).select(
        lit("t").alias("tenant_id"), struct(permuted_amount).alias("payment_details")
    )
    expected = pytest.approx(
        (size, 0.5 * size, 0.9 * size, 0.99 * size), abs=0.005 * size
    )
    assert {
        row[0]: row[1:]
        for row in collect_rows(estimates.estimate_invoice_quantiles(billing_df))
    } == {"t": expected, None: expected}


def assert_heavy_hitters(rows, exact_counts):
    total = exact_counts.total()
    estimated_counts = {product: count for product, count, _ in rows}
    assert all(row[2] == total for row in rows)
    assert {
        product for product, count in exact_counts.items() if count >= 0.001 * total
    } <= estimated_counts.keys()
    for product, count in estimated_counts.items():
        assert (
            exact_counts[product] >= 0.0005 * total
            and abs(count - exact_counts[product]) <= 0.0005 * total
        )


def test_finds_all_heavy_hitters(spark, data_dir):
    exact_counts = Counter(
        line["product_id"]
        for line in read_order_lines(data_dir)
        if line["product_id"] is not None
    )
    assert_heavy_hitters(
        collect_rows(analytics.estimated_best_sellers(spark, data_dir)), exact_counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    frequent_product = when(row_id % 1000 == 0, "just enough").when(
        row_id % 2002 == 1, "too few"
    )
    product = frequent_product.otherwise(row_id.cast("string"))
    orders_df = spark.range(1_000_000).select(
        array(struct(product.alias("product_id"))).alias("items")
    )
    exact_counts = Counter(
        product
        for (product,) in collect_rows(orders_df.select(col("items")[0]["product_id"]))
    )
    assert_heavy_hitters(
        collect_rows(estimates.find_heavy_hitters(orders_df)), exact_counts
    )
