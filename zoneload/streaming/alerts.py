"""Surge alerts: one per pincode and month, raised when its running load first reaches a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from zoneload.config import STANDARD_MODEL
from zoneload.functions.dates import month_start
from zoneload.functions.scoring import damped_load
from zoneload.operators.ranking import first_per_group, running_totals
from zoneload.operators.reuse import materialize
from zoneload.plans.feeds.records import to_records
from zoneload.session import resolve_output_folder
from zoneload.sources.versioned import AppendTable, VersionedTable
from zoneload.streaming.arrivals import stream_feed_rows
from zoneload.streaming.queries import finish, start

SURGE_LOAD = 300.0

_KEY_COLUMNS = ["pincode", "month_start"]
_ALERT_SCHEMA = "pincode string, month_start date, alerted_at timestamp, records bigint, running_load double"
_SUMS_SCHEMA = "pincode string, month_start date, received_at timestamp, demand double, records bigint"
# Keys are hashed into this many buckets to bound the broadcast size regardless of key cardinality.
_NUM_HASH_BUCKETS = 1_000_000
# Exceeds the error that rounding to six decimals or a different summation order can add to a load of 1.
_ROUNDING_MARGIN = 1e-6


def alerts_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the table of raised alerts, partitioned by month."""
    return VersionedTable(
        spark, f"{out_dir}/surge_alerts", _ALERT_SCHEMA, col("month_start")
    )


def _aggregate_by_timestamp(rows: DataFrame) -> DataFrame:
    """Sum per key and timestamp with map-side aggregation. Per-key state functions would shuffle a hot key to one task."""
    sum_columns = (F.sum(name).alias(name) for name in ("demand", "records"))
    return materialize(rows.groupBy(*_KEY_COLUMNS, "received_at").agg(*sum_columns))


def _filter_surge_candidates(
    existing_sums: DataFrame, new_sums: DataFrame, threshold: float
) -> list[DataFrame]:
    """Filter the existing and new sums, pruning keys that cannot reach the threshold in any arrival order.

    A sum moves the load towards the threshold only if its demand outweighs the damping that its records add. A key
    that stays below the threshold on those sums alone is below it at every timestamp. All rows of a key are kept or
    dropped together, so a hash collision causes extra work but does not change the result.
    """
    min_load = threshold - _ROUNDING_MARGIN * max(threshold, 1.0)
    if min_load <= 0:
        return [existing_sums, new_sums]
    key_hash = pmod(F.hash(*_KEY_COLUMNS), lit(_NUM_HASH_BUCKETS))
    candidate_hashes = (
        existing_sums.unionByName(new_sums)
        .filter(
            col("demand") > col("records") * (min_load / STANDARD_MODEL.damping_records)
        )
        .groupBy(*_KEY_COLUMNS)
        .agg(damped_load(F.sum("demand"), F.sum("records")).alias("load"))
        .filter(col("load") >= min_load)
        .select(key_hash.alias("key_hash"))
        .distinct()
    )
    return [
        sums.join(broadcast(candidate_hashes), key_hash == col("key_hash"), "semi")
        for sums in (existing_sums, new_sums)
    ]


def detect_first_surges(sums: DataFrame, threshold: float) -> DataFrame:
    """Return an alert for the earliest ``received_at`` at which each pincode's monthly load reaches the threshold.

    The load is checked at every timestamp, since further records can lower it again.
    """
    totals = running_totals(
        sums,
        _KEY_COLUMNS,
        ["received_at"],
        demand=col("demand"),
        records=col("records"),
    )
    count = col("running_records")
    load = damped_load(col("running_demand"), count)
    first_surges = first_per_group(
        totals.filter(F.round(load, 6) >= threshold), _KEY_COLUMNS, ["received_at"]
    )
    alerted_at = col("received_at").alias("alerted_at")
    return first_surges.select(
        *_KEY_COLUMNS, alerted_at, count.alias("records"), load.alias("running_load")
    )


def start_surge_alerts(
    rows: DataFrame,
    out_dir: str,
    threshold: float = SURGE_LOAD,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each new alert to :func:`alerts_table` exactly once.

    Sums are persisted per pincode, month and timestamp, and the keys in each micro-batch are re-evaluated from them in
    ``received_at`` order. As long as files arrive in that order, alerts never change. An out-of-order file is still
    processed, and corrects any alerts that its rows precede.

    Alerts are committed before the sums. After a failure between the two commits, the replay writes only the sums.
    """
    alerts = alerts_table(rows.sparkSession, out_dir)
    sums = AppendTable(
        rows.sparkSession,
        f"{out_dir}/loads_by_instant",
        _SUMS_SCHEMA,
        col("month_start"),
    )

    def process_batch(records: DataFrame, batch_id: int) -> None:
        if sums.has_applied(batch_id):
            return
        new_sums = _aggregate_by_timestamp(records)
        months = sums.partitions_of(new_sums)
        batch_keys = new_sums.select(*_KEY_COLUMNS).distinct()
        existing_candidates, new_candidates = _filter_surge_candidates(
            sums.read(months), new_sums, threshold
        )
        history = existing_candidates.join(
            batch_keys, _KEY_COLUMNS, "semi"
        ).unionByName(new_candidates)
        # Only an earlier batch can hold another sum for the same key and timestamp.
        new_alerts = detect_first_surges(
            _aggregate_by_timestamp(history) if sums.exists() else materialize(history),
            threshold,
        )
        alerts.update(
            batch_id,
            lambda existing: existing.join(
                batch_keys, _KEY_COLUMNS, "anti"
            ).unionByName(new_alerts),
            months,
        )
        sums.append(batch_id, new_sums, rebalance=False)

    records_with_month = to_records(rows).withColumn(
        "month_start", month_start(col("txn_day"))
    )
    records = records_with_month.select(
        *_KEY_COLUMNS, "received_at", "demand", lit(1).alias("records")
    )
    return start(
        records.writeStream.foreachBatch(process_batch),
        out_dir,
        "surge_alerts",
        interval,
    )


def stream_surge_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Detect surges before month end, alerting once when a pincode's month-to-date load reaches 300."""
    out_dir = resolve_output_folder(spark, out_dir)
    finish(start_surge_alerts(stream_feed_rows(spark, data_dir, batches), out_dir))
    return alerts_table(spark, out_dir).read()
