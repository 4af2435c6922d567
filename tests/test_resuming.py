"""Tests that incremental and streaming jobs match a full recompute regardless of batching, interruptions or replays."""

from __future__ import annotations

import itertools
from datetime import date, timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    TABLE_SCHEMAS,
    append_rows,
    assert_matches_sql,
    assert_same_rows,
    at,
    run_reference_sql,
    read_csv_rows,
    collect_rows,
    write_tables,
)
from zoneload.catalog import JOBS
from zoneload.config import Period
from zoneload.errors import InputChangedError
from zoneload.sources.folders import Journal
from zoneload.streaming import arrivals, districts, intake, loads
from zoneload.streaming.arrivals import stream_feed_rows

INCREMENTAL_JOBS = [
    "monthly_totals_merge",
    "reupload_upsert",
    "geo_master_upsert",
    "tier_history",
    "stream_priority_list",
    "stream_district_windows",
    "stream_surge_alerts",
]
STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]

# Maps each append-only table to its arrival-order column and the inclusive cutoff for the initial load.
ARRIVAL_CUTOFFS = {
    "feed_files": ("uploaded_at", at("2025-01-10")),
    "directory_files": ("issue_id", 2),
} | {
    table: ("received_at", at("2025-03-10"))
    for table in TABLE_SCHEMAS
    if table.endswith("_feed")
}


def split_by_arrival(data_dir: str) -> tuple[dict, dict]:
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet") for name in TABLE_SCHEMAS
    }
    initial_rows = {name: collect_rows(table) for name, table in tables.items()}
    new_rows = {}
    for name, (column, cutoff) in ARRIVAL_CUTOFFS.items():
        initial_rows[name] = collect_rows(
            tables[name].filter(pc.field(column) <= cutoff)
        )
        new_rows[name] = collect_rows(tables[name].filter(pc.field(column) > cutoff))
    return initial_rows, new_rows


@pytest.mark.parametrize("name", sorted({*INCREMENTAL_JOBS, *STREAMING_JOBS}))
def test_rerun_ingests_only_new_rows(spark, awkward_dir, tmp_path, out_dir, name):
    initial_rows, new_rows = split_by_arrival(awkward_dir)
    data_dir = write_tables(tmp_path / "data", **initial_rows)
    assert_matches_sql(JOBS[name](spark, data_dir, out_dir), data_dir, name)

    redelivered_rows = initial_rows["biometric_feed"][:50]
    new_rows["biometric_feed"] += [
        (10**6 + row[0], row[1], row[2] + timedelta(700), *row[3:])
        for row in redelivered_rows
    ]
    for table in ARRIVAL_CUTOFFS:
        append_rows(data_dir, table, new_rows[table])
    for _ in range(2):
        assert_matches_sql(JOBS[name](spark, data_dir, out_dir), data_dir, name)


def make_feed_row(
    row_id: int, received_at: str, txn_date: str, pincode: str, *counts: int
) -> tuple:
    return (
        row_id,
        "d.csv",
        at(received_at),
        txn_date,
        "S",
        "D",
        pincode,
        *map(str, counts),
    )


def write_three_month_feed(data_dir: Path) -> str:
    """Write an enrolment feed for January to March, with the latest rows received on 11 March."""
    month_pincodes = enumerate(
        itertools.product((1, 2, 3), ("110001", "110002", "110003"))
    )
    rows = [
        make_feed_row(
            n, f"2025-0{month}-11", f"10-{month}-2025", pincode, 0, 0, 1000 + n
        )
        for n, (month, pincode) in month_pincodes
    ]
    return write_tables(
        data_dir,
        enrolment_feed=rows,
        postal_directory=[(1, "110001", "D", "S", "1", "1")],
    )


@pytest.mark.parametrize(
    "name",
    [
        "monthly_totals_merge",
        "tier_history",
        "stream_district_windows",
        "stream_surge_alerts",
    ],
)
def test_rerun_handles_tied_timestamps_lagging_feed_and_new_month(
    spark, tmp_path, out_dir, name
):
    data_dir = write_three_month_feed(tmp_path / "data")
    JOBS[name](spark, data_dir, out_dir)
    append_rows(
        data_dir,
        "biometric_feed",
        [make_feed_row(1, "2025-03-11", "10-3-2025", "110001", 900, 900)],
    )
    lagging_rows = [
        make_feed_row(n, "2025-03-10", "9-3-2025", "110002", 0, 0) for n in range(9)
    ]
    append_rows(
        data_dir,
        "demographics_feed",
        [*lagging_rows, make_feed_row(9, "2025-03-10", "9-3-2025", "110001", 900, 900)],
    )
    assert_matches_sql(JOBS[name](spark, data_dir, out_dir), data_dir, name)

    append_rows(
        data_dir,
        "enrolment_feed",
        [make_feed_row(99, "2025-04-02", "1-4-2025", "110002", 0, 0, 50_000)],
    )
    expected = run_reference_sql(data_dir, name)
    corrupt_files(Path(data_dir).glob("*_feed.parquet/part-0.parquet"))
    assert_same_rows(JOBS[name](spark, data_dir, out_dir), expected)


def corrupt_files(paths) -> None:
    """Overwrite files with invalid bytes, preserving their size, so that any attempt to read them fails."""
    for path in paths:
        path.write_bytes(b"?" * path.stat().st_size)


@pytest.mark.parametrize(
    "name",
    [
        "monthly_totals_merge",
        *sorted(set(STREAMING_JOBS) - {"stream_clean_feeds", "stream_priority_list"}),
    ],
)
def test_batch_reads_and_writes_only_affected_partitions(
    spark, tmp_path, out_dir, name
):
    data_dir = write_three_month_feed(tmp_path / "data")
    JOBS[name](spark, data_dir, out_dir)
    existing_versions = set(Path(out_dir).glob("*/part=*/commit=*"))
    corrupt_files(
        part_file
        for version in existing_versions
        for part_file in version.glob("*.parquet")
    )
    append_rows(
        data_dir,
        "enrolment_feed",
        [make_feed_row(99, "2025-06-30", "30-6-2025", "110001", 0, 0, 5000)],
    )
    JOBS[name](spark, data_dir, out_dir)
    written_partitions = {
        version.parent.name
        for version in set(Path(out_dir).glob("*/part=*/commit=*")) - existing_versions
    }
    assert existing_versions and written_partitions in (
        {"part=June"},
        {"part=2025-06-01"},
        {"part=2025-06-30"},
    )


def test_merge_fails_when_input_file_is_rewritten(spark, tmp_path, out_dir):
    data_dir = write_three_month_feed(tmp_path / "data")
    JOBS["monthly_totals_merge"](spark, data_dir, out_dir, batches=1)
    part_file = f"{data_dir}/enrolment_feed.parquet/part-0.parquet"
    pq.write_table(pq.read_table(part_file).slice(4), part_file)
    with pytest.raises(InputChangedError, match="enrolment_feed"):
        JOBS["monthly_totals_merge"](spark, data_dir, out_dir)


def test_upserts_handle_out_of_order_uploads_and_directory_issues(
    spark, tmp_path, out_dir
):
    def make_upload_row(upload_id: int, name: str, day: int) -> tuple:
        return (
            upload_id,
            "biometric",
            name,
            at(f"2025-01-0{day}"),
            f"Month,pincode\nDec,11000{upload_id}\n".encode(),
        )

    def make_issue_row(issue_id: int, day: int) -> tuple:
        text = (
            f"pincode,district,statename,latitude,longitude\n110001,D{issue_id},S,1,2\n"
        )
        return issue_id, "i.csv", at(f"2025-01-0{day}"), text.encode()

    data_dir = write_tables(tmp_path / "data")
    batches = [
        (
            [make_upload_row(5, "a.csv", 5), make_upload_row(6, "b.csv", 5)],
            [make_issue_row(5, 1)],
        ),
        (
            [
                make_upload_row(7, "a.csv", 5),
                make_upload_row(1, "b.csv", 1),
                make_upload_row(2, "c.csv", 1),
            ],
            [make_issue_row(2, 9)],
        ),
    ]
    for uploads, issues in batches:
        append_rows(data_dir, "feed_files", uploads)
        append_rows(data_dir, "directory_files", issues)
        for name in ("reupload_upsert", "geo_master_upsert"):
            assert_matches_sql(JOBS[name](spark, data_dir, out_dir), data_dir, name)
    cleaned_dir = f"{out_dir}/uploads_in_force/cleaned_files/feed=biometric"
    rows_per_file = (
        read_csv_rows(f"{cleaned_dir}/file_name={name}.csv") for name in "abc"
    )
    assert [row["pincode"] for rows in rows_per_file for row in rows] == [
        "110007",
        "110006",
        "110002",
    ]


def test_micro_batches_are_bounded_by_bytes(spark, awkward_dir, out_dir, monkeypatch):
    monkeypatch.setattr(arrivals, "BYTES_PER_BATCH", 1000)
    for name in ("stream_district_windows", "stream_surge_alerts"):
        assert_matches_sql(JOBS[name](spark, awkward_dir, out_dir), awkward_dir, name)
    assert len(list(Path(out_dir).glob("progress/*/commits/[0-9]*"))) == 6


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_recovers_from_crash_between_write_and_commit(
    spark, awkward_dir, out_dir, monkeypatch, name
):
    commit_counter = itertools.count(1)
    original_append = Journal.append

    def fail_on_second_commit(journal: Journal, entry: str) -> None:
        if next(commit_counter) == 2:
            raise InterruptedError
        original_append(journal, entry)

    monkeypatch.setattr(Journal, "append", fail_on_second_commit)
    with pytest.raises((InterruptedError, StreamingQueryException)):
        JOBS[name](spark, awkward_dir, out_dir)
    assert_matches_sql(
        JOBS[name](spark, awkward_dir, out_dir, batches=5), awkward_dir, name
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_micro_batch_replay_is_idempotent(spark, awkward_dir, tmp_path, out_dir, name):
    initial_rows, new_rows = split_by_arrival(awkward_dir)
    data_dir = write_tables(tmp_path / "data", **initial_rows)
    JOBS[name](spark, data_dir, out_dir)
    # Delete the last commit file to simulate a crash just before the commit, so Spark replays the batch.
    for commits_dir in Path(out_dir).glob("progress/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

    for table in ARRIVAL_CUTOFFS:
        append_rows(data_dir, table, new_rows[table])
    assert_matches_sql(JOBS[name](spark, data_dir, out_dir), data_dir, name)


@pytest.mark.parametrize(
    "name", ["stream_clean_feeds", "stream_dedup_records", "stream_monthly_load"]
)
def test_one_file_per_micro_batch_matches_reference(spark, awkward_dir, out_dir, name):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir, out_dir, batches=3), awkward_dir, name
    )
    assert len(list(Path(out_dir).glob("progress/*/commits/[0-9]*"))) == 3


def test_tier_history_updates_when_period_is_extended(spark, awkward_dir, out_dir):
    JOBS["tier_history"](
        spark,
        awkward_dir,
        out_dir,
        Period(date(2024, 1, 1), date(2025, 11, 30)),
        batches=1,
    )
    assert_matches_sql(
        JOBS["tier_history"](spark, awkward_dir, out_dir), awkward_dir, "tier_history"
    )


def test_unreadable_uploads_are_reported_even_if_corrected_later(
    spark, awkward_dir, out_dir
):
    JOBS["reupload_upsert"](spark, awkward_dir, out_dir)
    malformed_uploads = [
        row
        for row in run_reference_sql(awkward_dir, "parsed_uploads").to_pylist()
        if row["damage"]
    ]
    reported = [
        (int(row["upload_id"]), row["damage"])
        for row in read_csv_rows(f"{out_dir}/findings/unreadable_uploads")
    ]
    assert_same_rows(
        reported, [(row["upload_id"], row["damage"]) for row in malformed_uploads]
    )


def test_stream_quarantine_matches_batch_rejected_records(spark, awkward_dir, out_dir):
    intake.stream_clean_feeds(spark, awkward_dir, out_dir)
    rejected = run_reference_sql(awkward_dir, "rejected_records").drop_columns(
        "lost_score"
    )
    assert_same_rows(
        intake.read_intake(spark, out_dir, intake.QUARANTINE).select(
            rejected.column_names
        ),
        rejected,
    )


def test_stream_writes_zstd_files_without_sorting(
    spark, awkward_dir, out_dir, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_finish = intake.finish

    def finish_and_record_limit(query) -> None:
        original_finish(query)
        writer_limits.append(int(spark.conf.get(conf_key)))

    monkeypatch.setattr(intake, "finish", finish_and_record_limit)
    intake.stream_clean_feeds(spark, awkward_dir, out_dir)
    part_files = list(Path(out_dir).glob("intake/destination=*/*.parquet"))
    assert (
        writer_limits[0] > len({part_file.parent for part_file in part_files}) == 2
        and spark.conf.get(conf_key) == "0"
    )
    assert {
        pq.read_metadata(part_file).row_group(0).column(0).compression
        for part_file in part_files
    } == {"ZSTD"}


def test_district_windows_with_master_too_large_to_broadcast(
    spark, awkward_dir, out_dir, many_tasks
):
    windows_df = JOBS["stream_district_windows"](spark, awkward_dir, out_dir)
    assert_matches_sql(windows_df, awkward_dir, "stream_district_windows")

    records = run_reference_sql(awkward_dir, "valid_records").to_pylist()
    delays = {
        (row["feed"], row["row_id"]): (row["received_day"] - row["txn_day"]).days
        for row in records
    }
    expected_rejects = [
        (*key, "late" if days > 0 else "future_dated")
        for key, days in delays.items()
        if not 0 <= days <= 14
    ]
    assert_same_rows(
        districts.rejected_records_table(spark, out_dir)
        .read()
        .select("feed", "row_id", "reason"),
        expected_rejects,
    )


def test_running_stream_picks_up_new_files(spark, awkward_dir, tmp_path, out_dir):
    initial_rows, new_rows = split_by_arrival(awkward_dir)
    data_dir = write_tables(tmp_path / "data", **initial_rows)
    query = loads.start_monthly_load(
        stream_feed_rows(spark, data_dir), out_dir, interval="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_rows(
            tmp_path / "delivered", "biometric_feed", new_rows["biometric_feed"]
        )
        staged_file = tmp_path / "delivered/biometric_feed.parquet/part-0.parquet"
        staged_file.rename(f"{data_dir}/biometric_feed.parquet/part-1.parquet")
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        loads.loads_table(spark, out_dir).read(), data_dir, "stream_monthly_load"
    )
