"""Test sketches against exact results and models against held-out labels."""

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from millrace.operators.regression import linear_fit
from millrace.operators.sketches import frequent_values
from millrace.plans.claims.likelihood import score_policies
from millrace.plans.claims.queries import claim_likelihood_model
from millrace.plans.logs.queries import approx_frequent_paths
from millrace.plans.logs.sql import PAGE_LINKS
from millrace.plans.shoppers.purchase_model import extract_session_prefixes
from millrace.plans.shoppers.queries import (
    approx_daily_shoppers,
    session_purchase_model,
    shopper_segments,
)
from millrace.plans.shoppers.segments import segment_shoppers
from millrace.plans.shoppers.sql import EXACT_DAILY_SHOPPERS, SESSION_METRICS
from millrace.plans.trips.queries import approx_trip_time_quantiles, trip_demand_model
from millrace.plans.trips.sql import DEMAND_BY_DAY, TRIP_SECONDS_BY_ZONE
from millrace.sources.tables import load_table
from tests.brute_force import compute_roc_auc
from tests.comparing import assert_matches_sql, assert_rows, run_sql


@pytest.fixture(params=["large_data", "odd_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_shopper_counts_are_within_two_percent(spark, data_dir):
    exact_rows = sorted(run_sql(EXACT_DAILY_SHOPPERS, data_dir).fetchall())
    for actual, expected in zip(
        sorted(approx_daily_shoppers(spark, data_dir).collect()),
        exact_rows,
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.02)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    durations_by_zone = {
        zone: np.array(values)
        for zone, values in run_sql(TRIP_SECONDS_BY_ZONE, data_dir).fetchall()
    }
    for zone, count, *quantiles in approx_trip_time_quantiles(
        spark, data_dir
    ).collect():
        durations = durations_by_zone.pop(zone)
        assert count == len(durations)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in durations
            assert (durations < value).sum() <= (probability + 0.005) * count
            assert (durations <= value).sum() >= (probability - 0.005) * count
    assert not durations_by_zone


def test_finds_all_frequent_pages(spark, data_dir):
    views = Counter()
    for _, page, weight in run_sql(PAGE_LINKS, data_dir).fetchall():
        views[page] += weight
    approx = dict(approx_frequent_paths(spark, data_dir).collect())
    total = views.total()
    assert {page for page in views if views[page] >= 0.005 * total} <= approx.keys()
    assert all(
        views[page] >= 0.004 * total
        and abs(approx[page] - views[page]) <= 0.001 * total
        for page in approx
    )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "30",
        }
    )
    page_expr = "CASE WHEN id % 200 = 0 THEN 'often' WHEN id % 1000 < 4 THEN 'less' ELSE string(id) END AS page"
    pages = spark.range(0, 1_000_000, 1, 10).selectExpr(page_expr)
    assert dict(frequent_values(pages, "page", 0.005, 0.001).collect()) == {
        "often": pytest.approx(5_000, abs=500)
    }
    assert frequent_values(pages.where("page = 'none'"), "page", 0.005, 0.001).isEmpty()


def test_expected_demand_matches_least_squares_fit(spark, data_dir):
    days = run_sql(DEMAND_BY_DAY, data_dir).fetchall()
    features = np.array([(1, *day[2:]) for day in days], float)
    trip_counts = [day[1] for day in days]
    fitted = features @ np.linalg.lstsq(features, trip_counts)[0]
    assert_rows(
        trip_demand_model(spark, data_dir),
        [(*day[:2], value) for day, value in zip(days, fitted.tolist())],
    )


def test_linear_fit_handles_constant_and_collinear_features(spark):
    df = spark.range(6).selectExpr(
        "id AS x", "0.1D * id AS scaled", "0.1D AS constant", "3 * id + 1 AS y"
    )
    fitted_df = df.select("x", linear_fit(df, "y", ["x", "scaled", "constant"]))
    assert_rows(fitted_df, [(x, 3 * x + 1.0) for x in range(6)])


def test_predicts_purchases_for_held_out_sessions(spark, large_data):
    scored_df = session_purchase_model(spark, large_data)
    held_out_sql = f"""
        SELECT user_id, session_start, time_to_purchase IS NOT NULL AS purchased
        FROM ({SESSION_METRICS}) WHERE session_start >= '2024-12-18'
    """
    assert_matches_sql(scored_df.drop("purchase_chance"), held_out_sql, large_data)
    labels, probabilities = map(
        list, zip(*scored_df.select("purchased", "purchase_chance").collect())
    )
    assert compute_roc_auc(labels, probabilities) > 0.85
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.02)


def test_session_prefix_excludes_purchase_and_later_events(table):
    actions = {
        "long": ["web", None, "cart_add", "purchase"],
        "short": ["web", "purchase", "web"],
        "bare": ["purchase"],
    }
    rows = [
        ("e", datetime(2025, 1, 1) + timedelta(minutes=25 * step), user, action)
        for user, user_actions in actions.items()
        for step, action in enumerate(user_actions)
    ]
    events = table(
        "event_id string, event_time timestamp_ntz, user_id string, user_action string",
        *rows,
    )
    prefixes = extract_session_prefixes(events)
    assert_rows(
        prefixes.drop("session_start"),
        [("long", True, "woa"), ("short", True, "w"), ("bare", True, "")],
    )


def test_predicts_claims_for_held_out_policies(spark, large_data):
    held_out = claim_likelihood_model(spark, large_data).where("held_out").collect()
    labels = [row.has_claims for row in held_out]
    probabilities = [row.claim_chance for row in held_out]
    assert len(held_out) > 1000 and all(
        row.policy_number[-1] in "05" for row in held_out
    )
    assert compute_roc_auc(labels, probabilities) > 0.72
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.04)


def test_held_out_labels_do_not_leak_into_model(spark, sample_data):
    claims = load_table(spark, sample_data, "claim_history")
    flipped_df = claims.withColumn(
        "has_claims", claims.has_claims != claims.policy_number.rlike("[05]$")
    )
    assert_rows(
        score_policies(flipped_df).drop("has_claims"),
        score_policies(claims).drop("has_claims").collect(),
    )


@pytest.mark.parametrize("tables", ["sample_data", "large_data"])
def test_four_segments_explain_over_half_of_variance(spark, request, tables):
    shoppers = shopper_segments(spark, request.getfixturevalue(tables)).toPandas()
    features = shoppers[["cart_share", "purchase_share"]].assign(
        activity=np.log10(shoppers.event_count)
    )
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(shoppers.segment).transform("mean")
    assert set(shoppers.segment) == {0, 1, 2, 3}
    assert (residuals**2).sum().sum() < 0.5 * (features**2).sum().sum()


def test_fewer_distinct_shoppers_than_segments(table):
    events = table(
        "user_id string, user_action string",
        ("a", "web"),
        ("b", None),
        ("c", "cart_add"),
        (None, "web"),
    )
    assert_rows(
        segment_shoppers(events).select("user_id", "segment"),
        [("a", 0), ("b", 0), ("c", 1)],
    )
