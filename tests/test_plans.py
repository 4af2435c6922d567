"""Tests for physical plan properties that determine whether a job scales on a cluster."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from zoneload.catalog import JOBS
from zoneload.errors import ZoneloadError
from zoneload.session import session_setting, get_shared_folder

BATCH_JOBS = [name for name in JOBS if not name.startswith("stream_")]


@pytest.fixture
def plans_of(spark, small_dir, monkeypatch):
    """Return a job runner that captures the plan of every DataFrame checkpointed, collected, written or returned."""
    captured_dfs: list[DataFrame] = []
    df_class = type(spark.range(0))

    def spy_on(action):
        def wrapper(df):
            captured_dfs.append(df)
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", spy_on(df_class.checkpoint))
    monkeypatch.setattr(df_class, "collect", spy_on(df_class.collect))
    monkeypatch.setattr(df_class, "write", property(spy_on(df_class.write.fget)))

    def explain_job(name: str, codegen: bool = False) -> list[str]:
        captured_dfs.append(JOBS[name](spark, small_dir))
        with (
            session_setting(spark, "spark.sql.maxMetadataStringLength", "2000"),
            session_setting(spark, "spark.sql.adaptive.enabled", "false"),
            redirect_stdout(io.StringIO()) as stdout,
        ):
            for df in captured_dfs:
                df.select("*").explain("codegen" if codegen else "simple")
        return stdout.getvalue().splitlines()

    return explain_job


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plans_avoid_cross_joins_scalar_udfs_and_repeated_feed_scans(plans_of, name):
    plan_lines = plans_of(name)
    slow_operators = (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
        "ArrowEvalPython",
    )
    assert not [
        line
        for line in plan_lines
        if any(operator in line for operator in slow_operators)
    ]
    if name != "monthly_totals_merge":
        assert (
            sum(
                "FileScan" in line and "txn_date" in line and "file_path" in line
                for line in plan_lines
            )
            <= 1
        )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in JOBS.items()
        if job.__module__.split(".")[-2] in ("feeds", "uploads", "scoring")
    ],
)
def test_codegen_methods_stay_under_jit_size_limit(plans_of, name):
    """The JVM does not JIT-compile methods over 8,000 bytes, and interpreting them is many times slower."""
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", "".join(plans_of(name, codegen=True))
    )
    assert max(map(int, method_sizes)) < 8000


def test_scoring_prunes_place_name_columns(plans_of):
    (scan,) = (
        line
        for line in plans_of("score_pincodes")
        if "FileScan" in line and "_feed.parquet" in line
    )
    assert "txn_date" in scan and "file_path" in scan and "district" not in scan


def test_each_merge_pushes_down_received_at_filters(plans_of):
    scans = [
        line
        for line in plans_of("monthly_totals_merge")
        if "FileScan" in line and "txn_date" in line
    ]
    assert len(scans) == 3
    assert all(
        "GreaterThanOrEqual(received_at" in scan
        and "LessThanOrEqual(received_at" in scan
        for scan in scans
    )


def test_upload_content_is_parsed_and_shuffled_once(plans_of):
    plan_lines = plans_of("clean_feed_files")
    (plan,) = (
        plan
        for plan in "\n".join(plan_lines).split("== Physical Plan ==")
        if "content:binary" in plan
    )
    assert plan.count("content:binary") == plan.count("Exchange hashpartitioning") == 1


def test_boundary_check_does_not_shuffle_offices(plans_of):
    exchanges = [
        line
        for line in plans_of("offices_within_boundary")
        if "Exchange hashpartitioning" in line
    ]
    assert all("feature_no" in exchange for exchange in exchanges)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ZoneloadError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
