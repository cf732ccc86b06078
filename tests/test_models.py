"""Evaluate the models on held-out data."""

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from mirrorlog.functions.positions import format_position
from mirrorlog.jobs import models
from mirrorlog.jobs.models.forecast import seasonal_forecast
from mirrorlog.jobs.models.odd_transactions import score_new_transactions
from mirrorlog.jobs.models.outlets import assign_clusters
from mirrorlog.jobs.models.void_risk import (
    build_bill_examples,
    predict_void_probabilities,
)
from mirrorlog.session import create_small_df
from tests.building import feed
from tests.comparing import assert_matches_sql, open_tables

BILL_SCHEMA = "pr_key bigint, status string, channel string, guests int, tran_date timestamp_ntz, total_amount decimal(18,2)"


def test_forecast_halves_mean_baseline_error(spark, large_dir):
    forecast = models.change_volume_forecast(spark, large_dir).collect()
    assert len(forecast) == 3 * 168
    for name, connection in [
        ("sale_changes", "pos"),
        ("sale_detail_changes", "pos"),
        ("stock_changes", "acc"),
    ]:
        with open_tables(large_dir) as tables:
            volumes = dict(tables.sql(f"""
                    SELECT date_trunc('hour', tran_end_time), count(DISTINCT start_lsn)
                    FROM {name} JOIN log_commits ON start_lsn = raw_start_lsn AND connection_id = '{connection}'
                    GROUP BY ALL""").fetchall())
        mean = sum(
            volumes.get(datetime(2024, 1, 1) + timedelta(hours=n), 0)
            for n in range(23 * 24)
        ) / (23 * 24)
        hourly_rows = [row for row in forecast if row.feed == name]
        assert all(
            row.actual_volume == volumes.get(row.hour_start, 0) for row in hourly_rows
        )
        error = sum(abs(row.actual_volume - row.forecast_volume) for row in hourly_rows)
        assert error <= 0.5 * sum(abs(row.actual_volume - mean) for row in hourly_rows)


def test_forecast_ignores_future_data_and_single_outlier(spark):
    start = datetime(2024, 1, 1)
    volumes = [hour % 24 for hour in range(21 * 24)] + [10**6] * 24
    volumes[5] = 10**6
    rows = [
        ("busy", start + timedelta(hours=hour), volume)
        for hour, volume in enumerate(volumes)
    ]
    rows += [("silent", hour_start, 0) for _, hour_start, _ in rows]
    hourly_df = create_small_df(
        spark, rows, "feed string, hour_start timestamp_ntz, volume bigint"
    )
    for row in seasonal_forecast(hourly_df, start + timedelta(days=21)).collect():
        assert row.forecast_volume == pytest.approx(
            row.hour_start.hour if row.feed == "busy" else 0
        )


def test_void_risk_meets_auc_and_calibration_thresholds(spark, large_dir):
    rows = models.void_risk_model(spark, large_dir).collect()
    voided = np.array([row.was_voided for row in rows])
    scores = np.array([row.void_probability for row in rows])
    area_under_curve = (
        np.sign(scores[voided, None] - scores[None, ~voided]).mean() + 1
    ) / 2
    assert area_under_curve >= 0.65
    assert abs(scores.mean() - voided.mean()) <= 0.04


def test_void_risk_scores_exactly_the_bills_opened_after_training(setting):
    scored_df = models.void_risk_model(*setting).filter(
        "void_probability BETWEEN 0 AND 1"
    )
    sql = """
        SELECT pr_key, coalesce(bool_or(status = 'void') OVER (PARTITION BY pr_key), false) AS was_voided
        FROM sale_changes
        QUALIFY row_number() OVER (PARTITION BY pr_key ORDER BY raw_start_lsn, raw_seqval, raw_operation) = 1
            AND raw_operation = 2 AND status = 'open' AND raw_start_lsn > unhex('00020080000000000000')"""
    assert_matches_sql(scored_df.drop("void_probability"), sql, setting[1])


@pytest.mark.parametrize(
    "train_upto", [0, 2, 20], ids=["no examples", "one label", "both labels"]
)
def test_void_risk_has_no_label_leakage(spark, train_upto):
    opened = [
        (key, 1, 2, key, "open", "delivery", None, None, Decimal(key % 3))
        for key in range(1, 21)
    ]
    voided = [
        (50, key, 4, key, "void", None, None, None, None) for key in (3, 6, 9, 31)
    ]
    identical_bills = [
        (30, key, 2, key, "open", None, None, None, None) for key in (31, 32)
    ]
    examples_df = build_bill_examples(
        feed(spark, opened + voided + identical_bills, BILL_SCHEMA)
    )
    scores = {
        row.pr_key: row
        for row in predict_void_probabilities(
            examples_df, format_position(train_upto)
        ).collect()
    }
    assert scores[31].was_voided and not scores[32].was_voided
    assert 0 <= scores[31].void_probability == scores[32].void_probability <= 1


def test_outlet_clusters_are_compact(setting):
    clustered_df = models.outlet_change_clusters(*setting)
    sql = """
        SELECT workstation_id, avg((raw_operation = 4)::INTEGER) AS update_share,
               avg((raw_operation = 1)::INTEGER) AS delete_share, count(*) / count(DISTINCT pr_key) AS changes_per_line
        FROM (SELECT DISTINCT * FROM sale_detail_changes) WHERE workstation_id IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(clustered_df.drop("cluster_id"), sql, setting[1])

    rows = clustered_df.collect()
    points, clusters = np.array([row[1:4] for row in rows]), np.array(
        [row.cluster_id for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    nearest = ((points[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == clusters).mean() >= 0.95
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize("values", [[], [0.1] * 3, [1.0, 1.0, 2.0, 5.0, 5.0]])
def test_assigns_one_cluster_per_distinct_point_when_fewer_than_k(spark, values):
    df = create_small_df(
        spark, [(value, 7.0) for value in values], "x double, constant double"
    )
    members = defaultdict(set)
    for row in assign_clusters(df, ["x", "constant"], 4).collect():
        members[row.cluster_id].add(row.x)
    assert members == {
        cluster: {value} for cluster, value in enumerate(sorted(set(values)))
    }


def test_bulk_changes_are_flagged_with_main_reason(spark):
    normal = [
        (format_position(lsn), 1 + lsn % 4, None if lsn % 50 == 0 else lsn % 2)
        for lsn in range(1, 1200)
    ]
    anomalies = [
        (format_position(2000), 5000, 0),
        (format_position(2001), 3, 800),
        (format_position(2002), 90, 0),
    ]
    transactions_df = create_small_df(
        spark,
        normal + anomalies,
        "cdc_start_lsn string, changes bigint, deletes bigint",
    )
    scored_df = score_new_transactions(
        transactions_df, format_position(1000), 0.002, ["changes", "deletes"]
    )
    assert scored_df.count() == 202
    flagged = (
        scored_df.filter("needs_review").orderBy("odd_score", ascending=False).collect()
    )
    assert [(row.changes, row.main_reason) for row in flagged] == [
        (5000, "changes"),
        (3, "deletes"),
        (90, "changes"),
    ]


def test_anomaly_rate_is_low_and_largest_transaction_is_flagged(spark, large_dir):
    scored = models.odd_transaction_scores(spark, large_dir).collect()
    assert all(0 <= row.odd_score < np.inf for row in scored)
    assert np.mean([row.needs_review for row in scored]) < 0.01
    assert max(
        scored, key=lambda row: row.bill_changes + row.line_changes + row.menu_changes
    ).needs_review
