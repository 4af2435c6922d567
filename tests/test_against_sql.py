"""Check that every job with a reference SQL query produces the same result as that query."""

from __future__ import annotations

import math

import pytest

from tests.support import assert_matches_sql
from zoneload import plain_sql
from zoneload.catalog import JOBS
from zoneload.errors import NoMatchError

JOBS_WITH_REFERENCE_SQL = sorted(set(JOBS) & set(plain_sql.names()))
RANKING_PACKAGES = ("scoring", "reports", "maps", "models")
JOBS_REQUIRING_GEO_MATCH = ("priority_report", "full_run", "republish_from_exports")


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), sample_dir, name)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_edge_cases_across_many_partitions(
    spark, awkward_dir, many_tasks, name
):
    assert_matches_sql(JOBS[name](spark, awkward_dir), awkward_dir, name)


def test_append_deliveries_loads_each_parseable_record_exactly_once(spark, awkward_dir):
    appended_df = JOBS["append_deliveries"](spark, awkward_dir)
    assert_matches_sql(appended_df.drop("row_id"), awkward_dir, "appended_records")
    assert (
        appended_df.groupBy("row_id")
        .count()
        .filter("count > 1 OR row_id IS NULL")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in JOBS.items()
        if job.__module__.split(".")[-2] in RANKING_PACKAGES
    ],
)
def test_ranking_jobs_handle_all_ties_and_missing_boundary(spark, flat_dir, name):
    result_df = JOBS[name](spark, flat_dir)
    if name in JOBS_WITH_REFERENCE_SQL:
        assert_matches_sql(result_df, flat_dir, name)
    else:
        assert all(
            math.isfinite(value)
            for row in result_df.collect()
            for value in row
            if isinstance(value, float)
        )


@pytest.mark.parametrize(
    "name", sorted(set(JOBS) - {"run_metrics", *JOBS_REQUIRING_GEO_MATCH})
)
def test_empty_tables_produce_no_rows(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


def test_empty_tables_produce_zero_totals(spark, empty_dir):
    assert_matches_sql(JOBS["run_metrics"](spark, empty_dir), empty_dir, "run_metrics")


@pytest.mark.parametrize("name", JOBS_REQUIRING_GEO_MATCH)
def test_reports_raise_no_match_error_on_empty_tables(spark, empty_dir, name):
    with pytest.raises(NoMatchError):
        JOBS[name](spark, empty_dir)
