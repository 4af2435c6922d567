"""Tests for jobs with no reference SQL: models are checked on held-out data, other jobs against brute force."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, stddev

from tests.support import assert_same_rows, run_reference_sql, make_df, collect_rows
from zoneload.config import REPORTING_PERIOD
from zoneload.plans.feeds import volumes
from zoneload.plans.feeds.records import read_records
from zoneload.plans.history.snapshots import build_monthly_snapshots
from zoneload.plans.models import anomalies, escalation, forecast, scaler, segments
from zoneload.plans.scoring import outliers, sensitivity
from zoneload.plans.scoring.scores import calendar_loads

LOAD_SCHEMA = "pincode string, EMA_i double"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def records(data_dir):
    return run_reference_sql(data_dir, "valid_records").to_pandas()


def make_loads_df(spark, values):
    return make_df(
        spark, [(f"{n:06d}", value) for n, value in enumerate(values)], LOAD_SCHEMA
    )


def test_approx_active_pincodes_are_close_to_exact_counts(spark, data_dir, records):
    month = records.month_start.map(date.isoformat)
    periods = pd.concat(
        records.assign(period=period)
        for period in (month.str[:7], month.str[:4], "all")
    )
    exact = (
        periods.fillna({"state": ""})
        .groupby(["state", "period"])
        .pincode.agg(["size", "nunique"])
    )
    result = (
        volumes.approx_active_pincodes(spark, data_dir)
        .toPandas()
        .set_index(["state", "period"])
        .sort_index()
    )
    assert result.records.to_dict() == exact["size"].to_dict()
    assert (
        (result.active_pincodes - exact["nunique"]).abs()
        <= np.maximum(0.05 * exact["nunique"], 2)
    ).all()


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir, records):
    groups = records.groupby(["feed", "month_start"]).score
    result = collect_rows(volumes.approx_score_quantiles(spark, data_dir))
    assert len(result) == groups.ngroups
    for feed, month, count, max_score, *estimates in result:
        scores = groups.get_group((feed, month))
        assert (count, max_score) == (len(scores), pytest.approx(scores.max()))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert np.isclose(scores, estimate).any()
            assert (scores < estimate - 1e-9).mean() <= quantile + 0.005
            assert (scores <= estimate + 1e-9).mean() >= quantile - 0.005


def test_busiest_pincodes(spark, data_dir, records):
    totals = records.groupby("feed").size().to_dict()
    counts = records.groupby(["feed", "pincode"]).size().to_dict()
    expected = [
        (feed, key, totals[feed], n)
        for (feed, key), n in counts.items()
        if n >= 0.0045 * totals[feed]
    ]
    assert_same_rows(volumes.approx_busiest_pincodes(spark, data_dir), expected)


def reference_sigma_clip(keys, values):
    values, removed_in = np.array(values), np.zeros(len(values), int)
    while True:
        inliers = values[removed_in == 0]
        z = (
            (values - inliers.mean()) / inliers.std()
            if inliers.std() > 1e-12 * abs(inliers.mean())
            else 0 * values
        )
        is_outlier = (z >= 3) & (removed_in == 0)
        if not is_outlier.any():
            return list(
                zip(
                    keys,
                    values.tolist(),
                    [n or None for n in removed_in.tolist()],
                    z.tolist(),
                )
            )
        removed_in[is_outlier] = removed_in.max() + 1


def test_clipped_scores(spark, data_dir):
    scores = run_reference_sql(data_dir, "score_pincodes").to_pydict()
    assert_same_rows(
        outliers.clipped_scores(spark, data_dir),
        reference_sigma_clip(scores["pincode"], scores["EMA_i"]),
    )


def test_sigma_clipping_iterates_until_convergence(spark):
    loads = make_loads_df(spark, [1.0] * 40 + [30.0**power for power in range(1, 26)])
    result = outliers.standardise_by_clipping(loads)
    assert_same_rows(result, reference_sigma_clip(*zip(*collect_rows(loads))))
    assert result.agg(F.max("removed_in"), F.max("clipped_z")).first() == (25, 0.0)


def test_standard_error_matches_stddev_of_identically_distributed_pincodes(spark):
    rng = np.random.default_rng(4)
    rows = [
        (f"{pincode:06d}", date(2025, month, 1), demand)
        for pincode in range(400)
        for month in (11, 12)
        for demand in rng.gamma(2, 20, rng.poisson(40)).tolist()
    ]
    scores = sensitivity.score_with_error_margins(
        make_df(spark, rows, "pincode string, txn_day date, demand double")
    )
    estimated, observed = scores.agg(avg("ema_error"), stddev("EMA_i")).first()
    assert estimated == pytest.approx(observed, rel=0.1)


def test_robust_scores_are_null_when_mad_is_zero(spark):
    result = outliers.standardise_by_median(
        make_loads_df(spark, [2.0, 2.0, 2.0, 9.0])
    ).drop("pincode", "EMA_i")
    assert collect_rows(result) == [(2.0, 0.0, None, None)] * 4


def test_scaler_handles_zero_variance_and_empty_training_data(spark):
    def compute_z_scores(training_values):
        model = scaler.fit_scaler(make_loads_df(spark, training_values))
        return collect_rows(
            scaler.apply_scaler(make_loads_df(spark, [7.0]), model).select(
                "z_score", "severity"
            )
        )

    assert compute_z_scores([5.0, 5.0]) == [(2.0, "Critical")]
    assert compute_z_scores([]) == [(None, None)]


def test_mahalanobis_distances(spark, data_dir):
    load_drivers = run_reference_sql(data_dir, "load_drivers").to_pandas()
    loads = load_drivers.pivot_table("contribution", "pincode", "feed", "sum")[
        ["enrolment", "biometric", "demographics"]
    ]
    centred = (loads - loads.mean()).to_numpy()
    loads["distance"] = np.sqrt(
        (centred @ np.linalg.inv(np.cov(centred.T, ddof=0)) * centred).sum(axis=1)
    )
    loads["is_anomaly"] = loads.distance >= 4
    assert_same_rows(
        anomalies.multivariate_anomalies(spark, data_dir), loads.itertuples()
    )


@pytest.mark.parametrize(
    "third",
    [lambda a, b: 0.0, lambda a, b: 0.1 * a + 0.7 * b],
    ids=["absent", "dependent"],
)
def test_singular_covariance_flags_no_anomalies(spark, third):
    rows = [
        (a, b, third(a, b))
        for a, b in np.random.default_rng(1).gamma(2, 50, (60, 2)).tolist()
    ]
    result = anomalies.detect_feed_mix_anomalies(
        make_df(
            spark,
            rows,
            ", ".join(f"{name} double" for name in anomalies.FEED_LOAD_COLUMNS),
        )
    )
    assert collect_rows(result.select("distance", "is_anomaly").distinct()) == [
        (None, False)
    ]


def test_forecast_outperforms_last_month_baseline(spark, data_dir, out_dir):
    result = forecast.load_forecast(spark, data_dir, out_dir).toPandas()
    loads = {
        (key, month): load
        for key, month, load in collect_rows(
            run_reference_sql(data_dir, "calendar_loads")
        )
    }
    november = date(2025, 11, 1)
    december = date(2025, 12, 1)
    known_pincodes = {key for key, month in loads if month < december}
    expected = [
        (key, loads.get((key, november), 0.0), loads.get((key, december), 0.0))
        for key in known_pincodes
    ]
    assert_same_rows(result.drop(columns="forecast").itertuples(index=False), expected)

    assert np.isfinite(result.forecast).all() and (result.forecast >= 0).all()
    errors = [
        (result[name] - result.actual_load).abs().mean()
        for name in ("forecast", "last_load")
    ]
    assert errors[0] < errors[1]
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/totals/forecast_errors"),
        [(len(result), *errors)],
    )


def test_forecast_has_no_leakage_from_target_month(spark, sample_dir):
    records = read_records(spark, sample_dir)
    with_future, without_future = (
        forecast.forecast_month(
            calendar_loads(input_df), REPORTING_PERIOD.last_month
        ).select("pincode", "forecast")
        for input_df in (records, records.where("txn_day < '2025-12-01'"))
    )
    assert_same_rows(with_future, without_future)


def test_forecast_handles_sparse_history(spark):
    loads = make_df(
        spark,
        [("110001", 99, 30.0), ("110002", 3, -5.0)],
        "pincode string, month_no int, load double",
    )
    active, inactive = sorted(forecast.forecast_month(loads, 100).collect())
    assert (active[:3], inactive) == (
        ("110001", 30.0, 0.0),
        ("110002", 0.0, 0.0, 0.0),
    ) and 0 <= active.forecast <= 30


def test_forecast_trains_on_old_history(spark):
    """The only trend in the training data is years old: loads that halve every month."""
    halving_rows = [
        (f"{key:06d}", 10 + month, 64 / 2**month)
        for key in range(200)
        for month in range(12)
    ]
    loads = make_df(
        spark,
        [*halving_rows, ("110001", 99, 30.0)],
        "pincode string, month_no int, load double",
    )
    (row,) = forecast.forecast_month(loads, 100).where("pincode = '110001'").collect()
    assert row.forecast == pytest.approx(15, rel=0.05)


def test_escalation_outcomes(spark, data_dir):
    snapshots = run_reference_sql(data_dir, "score_backfill").to_pandas()
    september = date(2025, 9, 1)
    escalated = set(
        snapshots[
            (snapshots.as_of > september) & (snapshots.severity != "Moderate")
        ].pincode
    )
    moderate = snapshots[
        (snapshots.as_of == september) & (snapshots.severity == "Moderate")
    ]
    result = escalation.escalation_risk(spark, data_dir)
    assert_same_rows(
        result.drop("risk"),
        [
            (key, z, key in escalated)
            for key, z in zip(moderate.pincode, moderate.z_score)
        ],
    )
    assert all(0 <= row.risk <= 1 for row in result.collect())


def compute_auc(risks: pd.DataFrame) -> float:
    margins = np.subtract.outer(
        *(
            risks.risk[risks.escalated == outcome].to_numpy()
            for outcome in (True, False)
        )
    )
    return (np.sign(margins).mean() + 1) / 2


def test_escalation_risk_meets_auc_and_brier_score_thresholds(spark, sample_dir):
    result = escalation.escalation_risk(spark, sample_dir).toPandas()
    assert compute_auc(result) >= 0.8
    assert ((result.risk - result.escalated) ** 2).mean() < result.escalated.var(ddof=0)


def test_escalation_risk_has_no_leakage_from_future_months(spark, sample_dir):
    def predict_risks(records):
        snapshots = build_monthly_snapshots(calendar_loads(records), REPORTING_PERIOD)
        return escalation.predict_risk_as_of(
            snapshots, REPORTING_PERIOD.last_month - 3
        ).select("pincode", "risk")

    records = read_records(spark, sample_dir)
    assert_same_rows(
        predict_risks(records), predict_risks(records.where("txn_day < '2025-10-01'"))
    )


def test_pincodes_with_recurring_spikes_get_highest_risk(spark):
    """One in ten pincodes spikes every sixth month. The rest are stable, negative, long inactive or new."""
    rng = np.random.default_rng(9)
    september = REPORTING_PERIOD.last_month - 3
    rows = [
        (
            f"{n:06d}",
            month,
            50 + rng.normal(0, 20) + 200 * (n % 10 == 0 and (month - n // 10) % 6 == 0),
        )
        for n in range(600)
        for month in range(
            REPORTING_PERIOD.first_month, REPORTING_PERIOD.last_month + 1
        )
    ]
    rows += [
        (f"9000{n:02d}", month, 250.0)
        for n in range(30)
        for month in range(september - 20, september + 4)
    ]
    rows += [
        ("999997", september - 11, 5.0),
        ("999998", september, -40.0),
        ("999999", september + 1, 900.0),
    ]
    snapshots = build_monthly_snapshots(
        make_df(spark, rows, "pincode string, month_no int, load double"),
        REPORTING_PERIOD,
    )
    result = escalation.predict_risk_as_of(snapshots, september).toPandas()
    assert set(result.pincode[result.pincode > "9"]) == {"999997", "999998"}
    assert result.escalated.sum() >= 10 and compute_auc(result) >= 0.8


def test_segmentation_recovers_synthetic_clusters(spark):
    rng = np.random.default_rng(10)
    clusters = [
        ("enrolment", 9, 1, 1),
        ("enrolment", 1, 1, 9),
        ("biometric", 0, 9, 1),
        ("biometric", 0, 1, 9),
    ]
    clusters.append(("demographics", 0, 5, -1))
    rows = [
        (
            f"{cluster_id}{n:05d}",
            feed,
            *(10.0 ** (n % 5) * count * rng.uniform(0.9, 1.1) for count in counts),
        )
        for cluster_id, (feed, *counts) in enumerate(clusters)
        for n in range(300 if cluster_id == 0 else 15)
    ]
    records = make_df(
        spark,
        rows,
        "pincode string, feed string, infant double, child double, adult double",
    )
    assignments = segments.assign_segments(
        segments.build_service_profiles(records)
    ).collect()
    assert (
        len({(row.pincode[0], row.segment) for row in assignments})
        == len({row.segment for row in assignments})
        == 5
    )


def test_segments_are_compact_and_stable(spark, sample_dir, out_dir):
    result = (
        segments.demand_segments(spark, sample_dir, out_dir)
        .toPandas()
        .set_index("pincode")
        .sort_index()
    )
    load_drivers = run_reference_sql(sample_dir, "load_drivers").to_pandas()
    people = load_drivers.pivot(
        index="pincode", columns=["feed", "bucket"], values="people"
    ).clip(lower=0)
    people = people[people.sum(axis=1) > 0]
    assert result.people.to_dict() == pytest.approx(people.sum(axis=1).to_dict())

    profiles = people.div(people.sum(axis=1), axis=0).to_numpy()
    centroids = np.array(
        [profiles[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert result.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(result)), result.segment]
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.4 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    sizes = spark.read.parquet(f"{out_dir}/segments").select("segment", "pincodes")
    assert dict(sizes.collect()) == result.segment.value_counts().to_dict()


def test_fewer_profiles_than_segments(spark):
    rows = [
        ("110001", "biometric", 0.0, 1.0, 3.0),
        ("110002", "biometric", 0.0, 2.0, 6.0),
    ]
    rows += [
        ("110003", "enrolment", 5.0, -1.0, 0.0),
        ("110004", "enrolment", 0.0, -1.0, 0.0),
    ]
    records = make_df(
        spark,
        rows,
        "pincode string, feed string, infant double, child double, adult double",
    )
    assignments = dict(
        segments.assign_segments(segments.build_service_profiles(records))
        .select("pincode", "segment")
        .collect()
    )
    assert assignments["110001"] == assignments["110002"] != assignments["110003"]
    assert "110004" not in assignments
