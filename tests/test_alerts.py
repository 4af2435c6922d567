"""Check on synthetic data that surge alerting shuffles only totals that can trigger an alert and misses no alerts."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_same_rows,
    at,
    collect_rows,
    write_tables,
)
from zoneload.streaming import alerts
from zoneload.streaming.arrivals import stream_feed_rows
from zoneload.streaming.queries import finish


def make_enrolment_rows(
    *enrolments: tuple[str | None, int, float | None]
) -> list[tuple]:
    """Build March enrolment rows from (pincode, arrival day, adult count) tuples. Demand equals the adult count."""
    return [
        (
            row_id,
            "d.csv",
            at(f"2025-03-{day:02d}"),
            "1-3-2025",
            "S",
            "D",
            pincode,
            "0",
            "0",
            adults and str(adults),
        )
        for row_id, (pincode, day, adults) in enumerate(enrolments)
    ]


def test_keys_below_threshold_are_stored_without_sort_or_reshuffle(
    spark, tmp_path, out_dir, monkeypatch
):
    df_class = type(spark.range(0))
    running_total_keys = []
    rebalanced_columns = []
    original_running_totals = alerts.running_totals
    original_hint = df_class.hint

    def spy_running_totals(df, *args, **kwargs):
        running_total_keys.extend(collect_rows(df.select("pincode")))
        return original_running_totals(df, *args, **kwargs)

    def spy_hint(df, *args):
        rebalanced_columns.extend(df.columns)
        return original_hint(df, *args)

    monkeypatch.setattr(alerts, "running_totals", spy_running_totals)
    monkeypatch.setattr(df_class, "hint", spy_hint)
    rows = make_enrolment_rows(
        ("110001", 1, 5),
        ("110001", 2, 2000),
        *(("110002", day, 110) for day in range(1, 31)),
    )
    alerts_df = alerts.stream_surge_alerts(
        spark, write_tables(tmp_path / "data", enrolment_feed=rows), out_dir
    )
    assert collect_rows(alerts_df.select("pincode", "records")) == [("110001", 2)]
    assert spark.read.parquet(f"{out_dir}/loads_by_instant").count() == len(rows)
    assert (
        running_total_keys == [("110001",)] * 2 and "demand" not in rebalanced_columns
    )


def test_no_alerts_are_missed_in_edge_cases_or_across_batches(spark, tmp_path, out_dir):
    rounded_up = [("110001", 1, 999.999999)]
    below_threshold = [("110002", 1, 999.999998)]
    decreasing = [("110003", 1, 1000), ("110003", 2, -5000)]
    duplicates = [("110004", 1, 550)] * 2
    damped = [("110005", 1, None), ("110005", 2, 1000)]
    rows = make_enrolment_rows(
        *rounded_up,
        *below_threshold,
        *decreasing,
        *duplicates,
        *damped,
        ("110006", 5, 550),
        (None, 1, 9000),
    )
    data_dir = write_tables(tmp_path / "data", enrolment_feed=rows)

    def run_and_get_alerted_pincodes() -> set[str]:
        alerts_df = alerts.stream_surge_alerts(spark, data_dir, out_dir)
        assert_matches_sql(alerts_df, data_dir, "stream_surge_alerts")
        return {row.pincode for row in alerts_df.collect()}

    assert run_and_get_alerted_pincodes() == {"110001", "110003", "110004"}
    append_rows(
        data_dir,
        "enrolment_feed",
        make_enrolment_rows(("110006", 5, 550), ("110004", 1, 1)),
    )
    assert run_and_get_alerted_pincodes() == {"110001", "110003", "110006"}


@pytest.mark.parametrize("limit, adults", [(0.0, None), (-3.0, -10), (3.0, 10)])
def test_alerts_trigger_at_low_thresholds(spark, tmp_path, out_dir, limit, adults):
    data_dir = write_tables(
        tmp_path / "data",
        enrolment_feed=make_enrolment_rows(("110001", 1, adults), ("110002", 1, -11)),
    )
    finish(alerts.start_surge_alerts(stream_feed_rows(spark, data_dir), out_dir, limit))
    expected = [("110001", date(2025, 3, 1), at("2025-03-01"), 1, limit)]
    assert_same_rows(alerts.alerts_table(spark, out_dir).read(), expected)
