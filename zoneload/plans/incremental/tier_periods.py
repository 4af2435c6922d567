"""Incrementally maintained SCD Type 2 history of each pincode's severity tier.

New deliveries are merged into stored totals per calendar month. The history is then rolled back to before the
earliest changed month and rebuilt from that month's snapshot onwards. The next run therefore corrects any month
with partial or missing data, without rereading processed deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    lag,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    when,
)

from zoneload.config import MONTH_WEIGHTS, REPORTING_PERIOD, Period
from zoneload.functions.dates import from_month_index, to_month_index
from zoneload.functions.scoring import damped_load
from zoneload.plans.feeds.records import to_records
from zoneload.plans.history.snapshots import build_monthly_snapshots
from zoneload.session import resolve_output_folder
from zoneload.sources.backlog import DeliveryBacklog, spans
from zoneload.sources.versioned import VersionedTable

_TOTALS_SCHEMA = "pincode string, month_no int, demand double, records bigint"
_SCHEMA = "pincode string, valid_from date, valid_to date, severity string, z_scores array<double>"
_OPEN = "open"
_LOOKBACK_MONTHS = len(MONTH_WEIGHTS) - 1
# Larger than any month index, so one high-water mark can encode both a batch number and a month.
_MARKS_PER_BATCH = 1_000_000


def get_history_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the table of validity periods and their monthly z-scores, partitioned by ``valid_to`` month.

    Its high-water mark encodes the last delivery batch applied and the last month covered.
    """
    partition_key = coalesce(to_month_index(col("valid_to")).cast("string"), lit(_OPEN))
    return VersionedTable(spark, f"{out_dir}/tier_history", _SCHEMA, partition_key)


def roll_back_history(history: DataFrame, month_index: int) -> DataFrame:
    """Roll the history back to its state before month ``month_index`` was applied."""
    months_before = month_index - to_month_index(col("valid_from"))
    return history.filter(months_before > 0).withColumns(
        {
            "valid_to": when(
                to_month_index(col("valid_to")) < month_index, col("valid_to")
            ),
            "z_scores": F.slice("z_scores", 1, months_before),
        }
    )


def extend_periods(
    history: DataFrame, snapshots: DataFrame, last_month: int
) -> DataFrame:
    """Extend the history with subsequent snapshots, through month index ``last_month``.

    A period is a run of consecutive months in one tier. ``valid_to`` is its exclusive end date, or null if
    it includes the last month. Closed periods are returned unchanged.
    """
    is_open = col("valid_to").isNull()
    new_months = snapshots.select("pincode", "as_of", "severity", array("z_score"))
    intervals = history.filter(is_open).drop("valid_to").union(new_months)

    pincode_window = Window.partitionBy("pincode").orderBy("valid_from")
    end_date = add_months("valid_from", size("z_scores"))
    extends_previous = (
        lag(struct(end_date, "severity"))
        .over(pincode_window)
        .eqNullSafe(struct("valid_from", "severity"))
    )
    periods = (
        intervals.withColumn("starts_period", ~extends_previous)
        .withColumn("period_no", count_if("starts_period").over(pincode_window))
        .groupBy("pincode", "period_no", "severity")
        .agg(
            F.min("valid_from").alias("valid_from"),
            nullif(F.max(end_date), from_month_index(lit(last_month + 1))).alias(
                "valid_to"
            ),
            flatten(
                sort_array(collect_list(struct("valid_from", "z_scores")))["z_scores"]
            ).alias("z_scores"),
        )
    )
    return history.filter(~is_open).unionByName(periods.drop("period_no"))


def apply_months(
    history: VersionedTable, totals: VersionedTable, first_month: int, last_month: int
) -> None:
    """Rebuild the history from month index ``first_month``, truncating it after ``last_month``."""
    monthly_totals = totals.read(
        [str(month) for month in range(first_month - _LOOKBACK_MONTHS, last_month + 1)]
    )
    loads = monthly_totals.withColumn(
        "load", damped_load(col("demand"), col("records"))
    )
    snapshots = build_monthly_snapshots(
        loads, Period.of_months(first_month, last_month)
    )
    last_applied_month = (history.mark() or 0) % _MARKS_PER_BATCH
    history.update(
        (totals.mark() or 0) * _MARKS_PER_BATCH + last_month,
        lambda periods: extend_periods(
            roll_back_history(periods, first_month), snapshots, last_month
        ),
        [_OPEN, *map(str, range(first_month, max(last_month, last_applied_month) + 1))],
    )


def tier_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = REPORTING_PERIOD,
    batches: int = 2,
) -> DataFrame:
    """Update and return each pincode's tier history, which shows how long hot spots last."""
    out_dir = resolve_output_folder(spark, out_dir)
    totals = VersionedTable(
        spark, f"{out_dir}/calendar_totals", _TOTALS_SCHEMA, col("month_no")
    )
    backlog = DeliveryBacklog(spark, data_dir, f"{out_dir}/progress/calendar_totals")
    for batch_no, feed_rows in backlog.batches_after(totals.mark(), 1):
        records = to_records(feed_rows).withColumns(
            {"month_no": to_month_index(col("txn_day")), "records": lit(1)}
        )
        totals.merge(
            batch_no, records, ["pincode", "month_no"], demand=F.sum, records=F.sum
        )

    history = get_history_table(spark, out_dir)
    last_applied_batch, last_applied_month = divmod(
        history.mark() or 0, _MARKS_PER_BATCH
    )
    lookback_start = period.first_month - _LOOKBACK_MONTHS
    changed_months = (
        month
        for month in map(int, totals.changed_since(last_applied_batch))
        if month >= lookback_start
    )
    for month_range in spans(
        max(min([last_applied_month + 1, *changed_months]), period.first_month),
        period.last_month,
        batches,
    ):
        apply_months(history, totals, *month_range)
    periods = roll_back_history(history.read(), period.last_month + 1)
    return periods.withColumns(
        {"run_months": size("z_scores"), "peak_z": array_max("z_scores")}
    ).drop("z_scores")
